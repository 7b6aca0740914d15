"""Options responses: expiry dates and contract chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import epoch_date, epoch_ts, nan_to_null, utc_date
from tickframe.sources.payloads import latest_ok, unwrap, vget

RESULT = "$.optionChain.result[0]"

CONTRACT_FIELDS = (
    ("contract_symbol", "contractSymbol", "string"),
    ("strike", "strike", "double"),
    ("last_price", "lastPrice", "double"),
    ("bid", "bid", "double"),
    ("ask", "ask", "double"),
    ("change", "change", "double"),
    ("percent_change", "percentChange", "double"),
    ("volume", "volume", "bigint"),
    ("open_interest", "openInterest", "bigint"),
    ("implied_volatility", "impliedVolatility", "double"),
    ("in_the_money", "inTheMoney", "boolean"),
    ("contract_size", "contractSize", "string"),
    ("currency", "currency", "string"),
)
CHAIN_COLS = (
    "symbol", "contract_symbol", "side", "expiration", "last_trade_date", "strike", "last_price", "bid", "ask",
    "change", "percent_change", "volume", "open_interest", "implied_volatility", "in_the_money", "contract_size",
    "currency",
)


def option_expirations(responses: DataFrame) -> DataFrame:
    """Distinct expiry dates (UTC) of each symbol's latest ok options response."""
    dates = latest_ok(responses, "options").select(
        "symbol", F.explode(vget(F.col("doc"), f"{RESULT}.expirationDates", "array<variant>")).alias("e")
    )
    return dates.select("symbol", epoch_date(unwrap(F.col("e"), "$", "bigint")).alias("expiration")).filter(
        F.col("expiration").isNotNull()
    ).distinct()


def option_chain(responses: DataFrame) -> DataFrame:
    """Calls and puts of the first chain of each symbol's latest ok options
    response; a contract repeated within a side keeps its later element."""
    v = F.col("doc")
    chains = latest_ok(responses, "options")
    sides = chains.select(
        "symbol", F.lit("call").alias("side"), F.posexplode(vget(v, f"{RESULT}.options[0].calls", "array<variant>"))
    ).unionByName(
        chains.select(
            "symbol", F.lit("put").alias("side"), F.posexplode(vget(v, f"{RESULT}.options[0].puts", "array<variant>"))
        )
    )
    c = F.col("col")
    typed = sides.select(
        "symbol", "side", "pos",
        *[unwrap(c, f"$.{src}", t).alias(name) for name, src, t in CONTRACT_FIELDS],
        epoch_date(unwrap(c, "$.expiration", "bigint")).alias("expiration"),
        epoch_ts(unwrap(c, "$.lastTradeDate", "bigint")).alias("last_trade_date"),
    )
    w = Window.partitionBy("symbol", "side", "contract_symbol").orderBy(F.col("pos").desc())
    return typed.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(*CHAIN_COLS)


def put_call_summary(contracts: DataFrame) -> DataFrame:
    """Per symbol and expiry of the latest snapshot: call and put volume and
    open interest (NULL as 0) and their put/call ratios.

    Contracts are first rolled up per (symbol, snapshot, expiry), an aggregate
    combined in each task before its shuffle; the latest snapshot is then
    chosen among those few rows, so a heavily traded underlying never lands
    whole in one task.
    """
    side = F.lower(F.trim(F.col("side")))

    def total(col: str, which: str) -> F.Column:
        return F.coalesce(F.sum(F.when(side == which, F.coalesce(F.col(col), F.lit(0)))), F.lit(0)).cast("bigint")

    per_snapshot = contracts.groupBy("symbol", "fetched_at", "expiration").agg(
        total("volume", "call").alias("call_volume"),
        total("volume", "put").alias("put_volume"),
        total("open_interest", "call").alias("call_oi"),
        total("open_interest", "put").alias("put_oi"),
    )
    agg = (
        per_snapshot.withColumn("_last", F.max("fetched_at").over(Window.partitionBy("symbol")))
        .filter(F.col("fetched_at") == F.col("_last"))
        .drop("fetched_at", "_last")
    )
    ratio = lambda p, c: F.try_divide(F.col(p).cast("double"), F.when(F.col(c) != 0, F.col(c).cast("double")))
    return agg.withColumns(
        {"put_call_volume": ratio("put_volume", "call_volume"), "put_call_oi": ratio("put_oi", "call_oi")}
    )


def latest_snapshot(contracts: DataFrame) -> DataFrame:
    """Each symbol's contracts of its latest snapshot, with ``first_expiry``, its earliest
    expiration there.  Snapshots are summed up in each task before the symbols meet."""
    snapshots = contracts.groupBy("symbol", "fetched_at").agg(F.min("expiration").alias("first_expiry"))
    newest = snapshots.groupBy("symbol").agg(F.max(F.struct("fetched_at", "first_expiry")).alias("_s")).select("symbol", "_s.*")
    return contracts.join(newest, ["symbol", "fetched_at"])


def chain_by_expiry(contracts: DataFrame, instruments: DataFrame, expiry=None, tz: str = "UTC") -> DataFrame:
    """Calls and puts of one expiration from every symbol's latest snapshot.

    ``expiry`` is a date; by default each symbol's earliest one is taken.
    ``last_trade_local`` is the last trade's wall-clock time in the zone ``tz``;
    ``underlying_price`` is NULL for symbols without an instrument.
    """
    wanted = F.col("first_expiry") if expiry is None else F.lit(expiry).cast("date")
    chain = latest_snapshot(contracts).filter(F.col("expiration") == wanted)
    second = F.unix_seconds(F.from_utc_timestamp("last_trade_date", tz))
    clock = F.pmod(second, F.lit(86_400))
    local = F.format_string(
        "%s %02d:%02d:%02d", F.date_from_unix_date(F.floor(second / 86_400).cast("int")).cast("string"),
        F.floor(clock / 3600), F.floor(clock / 60) % 60, clock % 60)
    prices = instruments.select("symbol", F.col("regular_market_price").alias("underlying_price"))
    return chain.withColumn("last_trade_local", local).join(prices, "symbol", "left").select(
        "symbol", "contract_symbol", "side", "expiration", "strike", "last_trade_local", "last_price", "bid", "ask", "change", "percent_change",
        "volume", "open_interest", "implied_volatility", "in_the_money", "contract_size", "currency", "underlying_price")


def volatility_premium(contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """The volatility that option prices imply for each expiry, less the one the underlying showed.

    ``prices (symbol, ts, close, volatility)`` are daily bars; a symbol's last one up to
    its latest snapshot counts.  ``implied`` is the mean over the calls and puts at the
    strike nearest to that close, the lower of two.  Expired contracts and those
    without an implied volatility are left out; symbols without a price stay.
    """
    live = latest_snapshot(contracts).filter((nan_to_null("implied_volatility") > 0) & (F.col("expiration") >= utc_date(F.col("fetched_at"))))
    strikes = live.groupBy("symbol", "expiration", "strike").agg(F.first("fetched_at").alias("fetched_at"), F.avg("implied_volatility").alias("implied"))
    snapshots = strikes.select("symbol", "fetched_at").distinct()
    known = prices.filter("close > 0").join(snapshots, "symbol").filter(F.col("ts") <= F.col("fetched_at"))
    bars = known.groupBy("symbol").agg(F.max_by(F.struct("close", "volatility"), "ts").alias("bar"))
    priced = strikes.join(bars, "symbol", "left").withColumn("underlying_price", F.col("bar.close"))
    order = F.struct(F.abs(F.col("strike") - F.col("underlying_price")), F.col("strike"))
    nearest = priced.groupBy("symbol", "expiration").agg(F.min_by(F.struct("underlying_price", "strike", "implied", F.col("bar.volatility").alias("realised")), order).alias("at"))
    rows = nearest.select("symbol", "expiration", *[F.when(F.col("at.underlying_price").isNotNull(), F.col(f"at.{c}")).alias(c) for c in ("underlying_price", "strike", "implied", "realised")])
    return rows.withColumn("premium", F.col("implied") - F.col("realised"))
