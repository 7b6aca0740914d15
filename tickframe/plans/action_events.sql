-- Current daily bars: latest fetch per (symbol, ts), ties to the greatest
-- close, volume, adj_close, open, high, low (NULL lowest); NaN prices are NULL.
WITH raw AS (
    SELECT symbol, ts,
        CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
        CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
        CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
        CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
        CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
        volume, fetched_at
    FROM daily_bars
),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, ts
            ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
        ) AS rn
        FROM raw
    ) WHERE rn = 1
),
dated AS (
    SELECT c.*,
        coalesce(i.timezone, 'America/New_York') AS tz,
        CAST(timezone(coalesce(i.timezone, 'America/New_York'), c.ts) AS DATE) AS session_date
    FROM cur c LEFT JOIN instruments i USING (symbol)
),
acts_typed AS (
    SELECT symbol, ex_ts, fetched_at,
        CASE
            WHEN lower(trim(kind)) IN ('dividend', 'dividends') THEN 'dividend'
            WHEN lower(trim(kind)) IN ('capital_gain', 'capital gain', 'capital gains', 'capitalgains', 'capital_gains')
                THEN 'capital_gain'
            WHEN lower(trim(kind)) IN ('split', 'splits', 'stock split', 'stock splits') THEN 'split'
        END AS kind,
        CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
        CASE WHEN isnan(numerator) THEN NULL ELSE numerator END AS numerator,
        CASE WHEN isnan(denominator) THEN NULL ELSE denominator END AS denominator
    FROM corporate_actions
),
acts AS (
    SELECT a.symbol, a.kind,
        CAST(timezone(coalesce(i.timezone, 'America/New_York'), a.ex_ts) AS DATE) AS ex_date,
        CASE WHEN a.kind = 'split' THEN a.numerator / NULLIF(a.denominator, 0) ELSE a.amount END AS value
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, ex_ts, kind
            ORDER BY fetched_at DESC, amount DESC NULLS LAST, numerator DESC NULLS LAST
        ) AS rn
        FROM acts_typed WHERE kind IS NOT NULL
    ) a LEFT JOIN instruments i USING (symbol)
    WHERE a.rn = 1
),
placed AS (
    SELECT symbol, bar_ts, kind, value FROM (
        SELECT a.symbol, a.kind, a.value, b.ts AS bar_ts,
            row_number() OVER (PARTITION BY a.symbol, a.kind, a.ex_date, a.value, a.rowid_ ORDER BY b.session_date, b.ts) AS pick
        FROM (SELECT *, row_number() OVER () AS rowid_ FROM acts) a
        JOIN dated b ON a.symbol = b.symbol AND b.session_date >= a.ex_date
    ) WHERE pick = 1
),
per_bar AS (
    SELECT symbol, bar_ts AS ts,
        sum(CASE WHEN kind = 'dividend' THEN value END) AS div_sum,
        sum(CASE WHEN kind = 'capital_gain' THEN value END) AS cg_sum,
        product(CASE WHEN kind = 'split' THEN value END) AS split_prod
    FROM placed GROUP BY symbol, bar_ts
),
attached AS (
    SELECT d.*,
        coalesce(p.div_sum, 0.0) AS dividends,
        coalesce(p.cg_sum, 0.0) AS capital_gains,
        coalesce(p.split_prod, 0.0) AS stock_splits
    FROM dated d LEFT JOIN per_bar p USING (symbol, ts)
)
SELECT symbol, ts, dividends, capital_gains, stock_splits FROM attached
WHERE dividends > 0 OR capital_gains > 0 OR stock_splits > 0
