WITH noop AS (SELECT 1),
shares_latest AS (
    SELECT symbol, ts, shares FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, fetched_at DESC, shares DESC) AS rn
        FROM share_counts
        WHERE shares IS NOT NULL
            AND ts >= TIMESTAMPTZ '2024-12-31 00:00:00+00' - INTERVAL 548 DAY
            AND ts <= TIMESTAMPTZ '2024-12-31 00:00:00+00'
    ) WHERE rn = 1
)
SELECT symbol, ts, shares FROM shares_latest
