-- Latest option snapshot per symbol, summed per expiry.
WITH snap AS (
    SELECT *, lower(trim(side)) AS s FROM (
        SELECT *, max(fetched_at) OVER (PARTITION BY symbol) AS last_fetch FROM option_contracts
    ) WHERE fetched_at = last_fetch
),
sums AS (
    SELECT symbol, expiration,
        CAST(coalesce(sum(CASE WHEN s = 'call' THEN coalesce(volume, 0) END), 0) AS BIGINT) AS call_volume,
        CAST(coalesce(sum(CASE WHEN s = 'put' THEN coalesce(volume, 0) END), 0) AS BIGINT) AS put_volume,
        CAST(coalesce(sum(CASE WHEN s = 'call' THEN coalesce(open_interest, 0) END), 0) AS BIGINT) AS call_oi,
        CAST(coalesce(sum(CASE WHEN s = 'put' THEN coalesce(open_interest, 0) END), 0) AS BIGINT) AS put_oi
    FROM snap GROUP BY symbol, expiration
)
SELECT symbol, expiration, call_volume, put_volume, call_oi, put_oi,
    put_volume / NULLIF(call_volume, 0) AS put_call_volume,
    put_oi / NULLIF(call_oi, 0) AS put_call_oi
FROM sums
