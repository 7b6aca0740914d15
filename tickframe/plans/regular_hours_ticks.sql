WITH prints AS (
    SELECT trade_id, symbol, ts, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, size, venue, conditions, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY received_at) AS rn FROM trade_ticks)
    WHERE rn = 1
),
dated_prints AS (
    SELECT p.*, CAST(timezone(coalesce(i.timezone, 'America/New_York'), p.ts) AS DATE) AS session_date
    FROM prints p LEFT JOIN instruments i USING (symbol)
),
days AS (
    SELECT DISTINCT symbol, session_date, regular_start, regular_end FROM trading_sessions
)
SELECT p.trade_id, p.symbol, p.ts, p.price, p.size, p.venue, p.conditions, p.received_at
FROM dated_prints p LEFT JOIN days d ON p.symbol = d.symbol AND p.session_date = d.session_date
WHERE d.symbol IS NULL OR (p.ts >= d.regular_start AND p.ts < d.regular_end)
