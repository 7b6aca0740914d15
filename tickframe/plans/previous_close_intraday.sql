WITH prints AS (
    SELECT trade_id, symbol, ts, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, size, venue, conditions, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY received_at) AS rn FROM trade_ticks)
    WHERE rn = 1
),
dated_prints AS (
    SELECT p.*, CAST(timezone(coalesce(i.timezone, 'America/New_York'), p.ts) AS DATE) AS session_date
    FROM prints p LEFT JOIN instruments i USING (symbol)
),
closes AS (
    SELECT symbol, session_date, arg_max(price, (ts, trade_id)) AS day_close
    FROM dated_prints WHERE price > 0 GROUP BY symbol, session_date
)
SELECT symbol, session_date, day_close AS previous_close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY session_date DESC) AS r FROM closes
) WHERE r = 2
