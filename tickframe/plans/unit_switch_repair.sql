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
prev AS (
    SELECT *,
        last_value(CASE WHEN close <> 0 THEN close END IGNORE NULLS) OVER (
            PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS pc
    FROM cur
),
steps AS (
    SELECT *,
        CASE WHEN close <> 0 AND pc IS NOT NULL AND abs(close / pc / 100 - 1) <= 0.1 THEN 1
            WHEN close <> 0 AND pc IS NOT NULL AND abs(close / pc / 0.01 - 1) <= 0.1 THEN -1
            ELSE 0 END AS st
    FROM prev
),
levels AS (
    SELECT *,
        coalesce(sum(st) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)
            AS level
    FROM steps
),
scaled AS (
    SELECT symbol, ts, open AS o0, high AS h0, low AS l0, close AS c0, adj_close AS a0, volume AS v0,
        open * pow(100, level) AS open,
        high * pow(100, level) AS high,
        low * pow(100, level) AS low,
        close * pow(100, level) AS close,
        adj_close * pow(100, level) AS adj_close,
        CAST(round(volume / pow(100, level)) AS BIGINT) AS volume
    FROM levels
)
SELECT symbol, ts, open, high, low, close, adj_close, volume,
    (open IS DISTINCT FROM o0 OR high IS DISTINCT FROM h0 OR low IS DISTINCT FROM l0 OR close IS DISTINCT FROM c0
        OR adj_close IS DISTINCT FROM a0 OR volume IS DISTINCT FROM v0) AS repaired
FROM scaled
