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
ok AS (
    SELECT response_id, symbol, fetched_at, js -> '$.chart.result[0]' AS r
    FROM classified WHERE endpoint = 'chart' AND status = 'ok'
),
arrays AS (
    SELECT response_id, symbol, fetched_at,
        r ->> '$.meta.dataGranularity' AS interval,
        CAST(r -> '$.timestamp' AS BIGINT[]) AS t,
        CAST(r -> '$.indicators.quote[0].open' AS DOUBLE[]) AS o,
        CAST(r -> '$.indicators.quote[0].high' AS DOUBLE[]) AS h,
        CAST(r -> '$.indicators.quote[0].low' AS DOUBLE[]) AS l,
        CAST(r -> '$.indicators.quote[0].close' AS DOUBLE[]) AS c,
        CAST(r -> '$.indicators.quote[0].volume' AS BIGINT[]) AS v,
        CASE WHEN json_type(r, '$.indicators.adjclose[0].adjclose') = 'ARRAY'
            THEN CAST(r -> '$.indicators.adjclose[0].adjclose' AS DOUBLE[]) END AS ac,
        coalesce(json_type(r, '$.indicators.adjclose[0].adjclose') = 'ARRAY', false) AS has_ac
    FROM ok
),
positions AS (
    SELECT *, unnest(range(1, len(t) + 1)) AS i FROM arrays
),
rows_ AS (
    SELECT response_id, symbol, fetched_at, interval, i, t[i] AS epoch,
        o[i] AS open, h[i] AS high, l[i] AS low, c[i] AS close,
        CASE WHEN has_ac THEN ac[i] ELSE c[i] END AS adj_close,
        v[i] AS volume
    FROM positions
    WHERE t[i] IS NOT NULL
)
SELECT symbol, interval, to_timestamp(epoch) AS ts, open, high, low, close, adj_close, volume FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, interval, epoch ORDER BY fetched_at DESC, response_id DESC, i DESC
    ) AS rn
    FROM rows_
) WHERE rn = 1
