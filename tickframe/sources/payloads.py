"""Landed vendor responses: classification and selection of the current ones.

Bodies are parsed once into Spark's ``VARIANT`` type (``try_parse_json``), so
loose JSON - values bare or wrapped as ``{raw, fmt}``, keys that carry data,
arrays with NULL items - is read with path lookups instead of a fixed schema.
A body that fails any check gets a status and is never parsed further, so one
bad response cannot abort a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Root object of each JSON endpoint's body.
ROOTS = {"chart": "chart", "timeseries": "timeseries", "options": "optionChain", "summary": "quoteSummary"}
#: Endpoints whose bodies are HTML or plain text rather than JSON.
TEXT_ENDPOINTS = ("earnings", "isin")
STATUS_COLS = ("response_id", "symbol", "endpoint", "status", "error_text")


def vget(v: Column | str, path: str, type_: str = "variant") -> Column:
    """``try_variant_get`` with a literal JSON path; NULL on a missing path or a
    value that does not cast."""
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, path, type_)


def unwrap(v: Column, path: str, type_: str) -> Column:
    """A value that may arrive bare or wrapped as ``{"raw": ..., "fmt": ...}``.
    An object without ``raw`` holds no value; it never becomes text."""
    bare = vget(v, path, type_)
    if type_ == "string":
        bare = F.when(vget(v, path, "map<string,variant>").isNull(), bare)
    return F.coalesce(vget(v, f"{path}.raw", type_), bare)


def present(v: Column) -> Column:
    """True when a variant lookup found a non-null JSON value."""
    return v.isNotNull() & ~F.is_variant_null(v)


def _nonempty_array(v: Column, path: str) -> Column:
    arr = vget(v, path, "array<variant>")
    return arr.isNotNull() & (F.size(arr) > 0)


def classify(responses: DataFrame) -> DataFrame:
    """Adds ``status`` and ``error_text`` (and the parsed body ``doc``) to every response.

    The first check that holds decides: empty, rate_limited, outage; then, for
    JSON endpoints only, html, invalid_json, vendor_error, missing_result;
    else ok.  Responses that are classified already, as in a written table of
    them, pass through, so that many parsers can share one classification.
    """
    if {"doc", "status"} <= set(responses.columns):
        return responses
    body, endpoint = F.col("body"), F.col("endpoint")
    trimmed = F.regexp_replace(F.coalesce(body, F.lit("")), r"^\s+|\s+$", "")
    doc = F.try_parse_json(body)
    parsed = responses.withColumn("doc", F.when(~endpoint.isin(*TEXT_ENDPOINTS), doc))
    v = F.col("doc")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    # A body's root is whichever of the known root objects it holds (vendor
    # errors arrive chart-shaped on other endpoints too).
    root_error = F.coalesce(*[F.when(present(vget(v, f"$.{r}.error")), vget(v, f"$.{r}.error")) for r in ROOTS.values()])
    error_text = F.coalesce(
        *[
            F.coalesce(vget(v, f"$.{r}.error.description", "string"), vget(v, f"$.{r}.error.code", "string"))
            for r in ROOTS.values()
        ]
    )
    result = F.coalesce(*[F.when(present(vget(v, f"$.{r}")), vget(v, f"$.{r}.result")) for r in ROOTS.values()])
    has_result = F.when(
        endpoint == "search", _nonempty_array(v, "$.quotes") | _nonempty_array(v, "$.news")
    ).otherwise(F.coalesce(F.size(F.try_variant_get(result, "$", "array<variant>")) > 0, F.lit(False)))
    status_code = vget(v, "$.status_code")
    vendor_error = present(status_code) | present(root_error)
    error_text = F.when(
        present(status_code),
        F.coalesce(vget(v, "$.description", "string"), vget(v, "$.status_code", "string")),
    ).otherwise(error_text)

    status = (
        F.when(trimmed == "", F.lit("empty"))
        .when(body.contains("Too Many Requests"), F.lit("rate_limited"))
        .when(body.contains("Will be right back"), F.lit("outage"))
        .when(endpoint.isin(*TEXT_ENDPOINTS), F.lit("ok"))
        .when(F.lower(trimmed).startswith("<"), F.lit("html"))
        .when(~is_object, F.lit("invalid_json"))
        .when(vendor_error, F.lit("vendor_error"))
        .when(~has_result, F.lit("missing_result"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("status", status).withColumn(
        "error_text", F.when(F.col("status").isin("vendor_error", "ok", "missing_result"), error_text)
    )


def payload_status(responses: DataFrame) -> DataFrame:
    return classify(responses).select(*STATUS_COLS)


def latest(df: DataFrame, keys=("symbol",), position: str | None = None) -> DataFrame:
    """Per ``keys`` the row with the latest ``fetched_at``, ties to the greater
    ``response_id``; within one response, to the later array ``position``.

    An aggregate (``max_by`` of the row by its rank), so Spark keeps one row
    per key in each task before the shuffle: a key fetched again and again
    never gathers all its copies, bodies included, in one task.
    """
    rank = [F.col("fetched_at"), F.col("response_id")]
    if position is not None:
        rank.append(F.col(position))
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*rank)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def ok_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Classified ok responses of one endpoint (``doc`` holds the parsed body)."""
    return classify(responses.filter(F.col("endpoint") == endpoint)).filter(F.col("status") == "ok")


def latest_ok(responses: DataFrame, endpoint: str, keys=("symbol",)) -> DataFrame:
    """The current ok response per symbol for one endpoint."""
    return latest(ok_responses(responses, endpoint), keys)
