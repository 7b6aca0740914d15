-- Landed responses classified as in payload_status; only ok ones are parsed.
WITH r AS (
    SELECT response_id, symbol, endpoint, fetched_at, body,
        regexp_replace(coalesce(body, ''), '^\s+|\s+$', '', 'g') AS tb
    FROM vendor_responses
),
j AS (
    SELECT *,
        CASE WHEN endpoint NOT IN ('earnings', 'isin') AND json_valid(body) AND json_type(body) = 'OBJECT'
            THEN CAST(body AS JSON) END AS js
    FROM r
),
f AS (
    SELECT *,
        coalesce(json_type(js, '$.chart.error'), 'NULL') <> 'NULL'
            OR coalesce(json_type(js, '$.timeseries.error'), 'NULL') <> 'NULL'
            OR coalesce(json_type(js, '$.optionChain.error'), 'NULL') <> 'NULL'
            OR coalesce(json_type(js, '$.quoteSummary.error'), 'NULL') <> 'NULL' AS root_error,
        coalesce(json_type(js, '$.status_code'), 'NULL') <> 'NULL' AS has_status_code,
        CASE
            WHEN json_type(js, '$.chart') IS NOT NULL AND json_type(js, '$.chart') <> 'NULL' THEN '$.chart.result'
            WHEN json_type(js, '$.timeseries') IS NOT NULL AND json_type(js, '$.timeseries') <> 'NULL' THEN '$.timeseries.result'
            WHEN json_type(js, '$.optionChain') IS NOT NULL AND json_type(js, '$.optionChain') <> 'NULL' THEN '$.optionChain.result'
            WHEN json_type(js, '$.quoteSummary') IS NOT NULL AND json_type(js, '$.quoteSummary') <> 'NULL' THEN '$.quoteSummary.result'
        END AS result_path
    FROM j
),
g AS (
    SELECT *,
        CASE WHEN endpoint = 'search' THEN
                (coalesce(json_type(js, '$.quotes') = 'ARRAY' AND json_array_length(js, '$.quotes') > 0, false)
                 OR coalesce(json_type(js, '$.news') = 'ARRAY' AND json_array_length(js, '$.news') > 0, false))
            ELSE coalesce(json_type(js, result_path) = 'ARRAY' AND json_array_length(js, result_path) > 0, false)
        END AS has_result,
        coalesce(
            CASE WHEN has_status_code THEN coalesce(js ->> '$.description', js ->> '$.status_code') END,
            js ->> '$.chart.error.description', js ->> '$.chart.error.code',
            js ->> '$.timeseries.error.description', js ->> '$.timeseries.error.code',
            js ->> '$.optionChain.error.description', js ->> '$.optionChain.error.code',
            js ->> '$.quoteSummary.error.description', js ->> '$.quoteSummary.error.code'
        ) AS err_text
    FROM f
),
classified AS (
    SELECT g.*,    CASE
        WHEN tb = '' THEN 'empty'
        WHEN contains(body, 'Too Many Requests') THEN 'rate_limited'
        WHEN contains(body, 'Will be right back') THEN 'outage'
        WHEN endpoint IN ('earnings', 'isin') THEN 'ok'
        WHEN starts_with(lower(tb), '<') THEN 'html'
        WHEN js IS NULL THEN 'invalid_json'
        WHEN has_status_code OR root_error THEN 'vendor_error'
        WHEN NOT has_result THEN 'missing_result'
        ELSE 'ok'
    END AS status
    FROM g
),
latest_ok AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, endpoint ORDER BY fetched_at DESC, response_id DESC) AS rn_ok
        FROM classified WHERE status = 'ok'
    ) WHERE rn_ok = 1
),
summary AS (
    SELECT symbol, js -> '$.quoteSummary.result[0]' AS r FROM latest_ok WHERE endpoint = 'summary'
),
activity AS (
    SELECT symbol, r -> '$.netSharePurchaseActivity' AS a FROM summary
    WHERE json_type(r, '$.netSharePurchaseActivity') = 'OBJECT'
)
SELECT symbol, period, CAST(row_no AS INTEGER) AS row_no, label, shares, trans FROM (
    SELECT symbol, coalesce(coalesce(a ->> '$.period.raw', a ->> '$.period'), '') AS period, 1 AS row_no, 'Purchases' AS label,
        TRY_CAST(coalesce(a ->> '$.buyInfoShares.raw', a ->> '$.buyInfoShares') AS DOUBLE) AS shares, TRY_CAST(TRY_CAST(coalesce(a ->> '$.buyInfoCount.raw', a ->> '$.buyInfoCount') AS DOUBLE) AS BIGINT) AS trans
    FROM activity
    UNION ALL
    SELECT symbol, coalesce(coalesce(a ->> '$.period.raw', a ->> '$.period'), '') AS period, 2 AS row_no, 'Sales' AS label,
        TRY_CAST(coalesce(a ->> '$.sellInfoShares.raw', a ->> '$.sellInfoShares') AS DOUBLE) AS shares, TRY_CAST(TRY_CAST(coalesce(a ->> '$.sellInfoCount.raw', a ->> '$.sellInfoCount') AS DOUBLE) AS BIGINT) AS trans
    FROM activity
    UNION ALL
    SELECT symbol, coalesce(coalesce(a ->> '$.period.raw', a ->> '$.period'), '') AS period, 3 AS row_no, 'Net Shares Purchased (Sold)' AS label,
        TRY_CAST(coalesce(a ->> '$.netInfoShares.raw', a ->> '$.netInfoShares') AS DOUBLE) AS shares, TRY_CAST(TRY_CAST(coalesce(a ->> '$.netInfoCount.raw', a ->> '$.netInfoCount') AS DOUBLE) AS BIGINT) AS trans
    FROM activity
    UNION ALL
    SELECT symbol, coalesce(coalesce(a ->> '$.period.raw', a ->> '$.period'), '') AS period, 4 AS row_no, 'Total Insider Shares Held' AS label,
        TRY_CAST(coalesce(a ->> '$.totalInsiderShares.raw', a ->> '$.totalInsiderShares') AS DOUBLE) AS shares, CAST(NULL AS BIGINT) AS trans
    FROM activity
    UNION ALL
    SELECT symbol, coalesce(coalesce(a ->> '$.period.raw', a ->> '$.period'), '') AS period, 5 AS row_no, '% Net Shares Purchased (Sold)' AS label,
        TRY_CAST(coalesce(a ->> '$.netPercentInsiderShares.raw', a ->> '$.netPercentInsiderShares') AS DOUBLE) AS shares, CAST(NULL AS BIGINT) AS trans
    FROM activity
    UNION ALL
    SELECT symbol, coalesce(coalesce(a ->> '$.period.raw', a ->> '$.period'), '') AS period, 6 AS row_no, '% Buy Shares' AS label,
        TRY_CAST(coalesce(a ->> '$.buyPercentInsiderShares.raw', a ->> '$.buyPercentInsiderShares') AS DOUBLE) AS shares, CAST(NULL AS BIGINT) AS trans
    FROM activity
    UNION ALL
    SELECT symbol, coalesce(coalesce(a ->> '$.period.raw', a ->> '$.period'), '') AS period, 7 AS row_no, '% Sell Shares' AS label,
        TRY_CAST(coalesce(a ->> '$.sellPercentInsiderShares.raw', a ->> '$.sellPercentInsiderShares') AS DOUBLE) AS shares, CAST(NULL AS BIGINT) AS trans
    FROM activity
)
