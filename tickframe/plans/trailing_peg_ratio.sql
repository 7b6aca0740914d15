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
items AS (
    SELECT response_id, symbol, fetched_at, unnest(json_extract(js, '$.timeseries.result[*]')) AS item
    FROM classified WHERE endpoint = 'timeseries' AND status = 'ok'
),
fields AS (
    SELECT response_id, symbol, fetched_at, item, unnest(json_keys(item)) AS field FROM items
),
facts AS (
    SELECT response_id, symbol, fetched_at,
        regexp_extract(field, '^(annual|quarterly|trailing)([A-Z].*)$', 1) AS freq,
        regexp_extract(field, '^(annual|quarterly|trailing)([A-Z].*)$', 2) AS metric,
        unnest(CAST(json_extract(item, '$."' || field || '"') AS JSON[])) AS p
    FROM fields
    WHERE regexp_matches(field, '^(annual|quarterly|trailing)([A-Z].*)$')
        AND json_type(item, '$."' || field || '"') = 'ARRAY'
),
typed AS (
    SELECT response_id, symbol, fetched_at, freq, metric,
        CAST(p ->> '$.asOfDate' AS DATE) AS as_of,
        CAST(p ->> '$.reportedValue.raw' AS DOUBLE) AS value
    FROM facts WHERE json_type(p) = 'OBJECT'
),
ingested AS (
    SELECT symbol, freq, metric, as_of, value FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, freq, metric, as_of ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM typed WHERE as_of IS NOT NULL
    ) WHERE rn = 1
)
SELECT symbol, arg_max(as_of, as_of) AS as_of, arg_max(value, as_of) AS peg_ratio
FROM ingested
WHERE freq = 'trailing' AND metric = 'PegRatio' AND value IS NOT NULL
    AND as_of >= DATE '2024-12-31' - INTERVAL 6 MONTH AND as_of <= DATE '2024-12-31'
GROUP BY symbol
