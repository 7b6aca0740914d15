WITH prints AS (
    SELECT trade_id, symbol, ts, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, size, venue, conditions, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY received_at) AS rn FROM trade_ticks)
    WHERE rn = 1
),
dated_prints AS (
    SELECT p.*, CAST(timezone(coalesce(i.timezone, 'America/New_York'), p.ts) AS DATE) AS session_date
    FROM prints p LEFT JOIN instruments i USING (symbol)
)
SELECT symbol, session_date,
    sum(price * size) / NULLIF(sum(size), 0) AS vwap,
    sum(price * size) AS value,
    CAST(sum(size) AS BIGINT) AS volume,
    CAST(count(*) AS BIGINT) AS trades
FROM dated_prints WHERE price > 0 AND size IS NOT NULL
GROUP BY symbol, session_date
