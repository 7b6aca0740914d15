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
sides AS (
    SELECT symbol, 'call' AS side, js -> '$.optionChain.result[0].options[0].calls' AS arr
    FROM latest_ok WHERE endpoint = 'options'
    UNION ALL
    SELECT symbol, 'put' AS side, js -> '$.optionChain.result[0].options[0].puts' AS arr
    FROM latest_ok WHERE endpoint = 'options'
),
items AS (
    SELECT symbol, side, i, arr -> ('$[' || i || ']') AS c FROM (
        SELECT *, unnest(range(CAST(coalesce(json_array_length(arr), 0) AS BIGINT))) AS i FROM sides WHERE json_type(arr) = 'ARRAY'
    )
),
typed AS (
    SELECT symbol, side, i,
        coalesce(c ->> '$.contractSymbol.raw', c ->> '$.contractSymbol') AS contract_symbol,
        CAST(to_timestamp(TRY_CAST(coalesce(c ->> '$.expiration.raw', c ->> '$.expiration') AS BIGINT)) AS DATE) AS expiration,
        to_timestamp(TRY_CAST(coalesce(c ->> '$.lastTradeDate.raw', c ->> '$.lastTradeDate') AS BIGINT)) AS last_trade_date,
        TRY_CAST(coalesce(c ->> '$.strike.raw', c ->> '$.strike') AS DOUBLE) AS strike,
        TRY_CAST(coalesce(c ->> '$.lastPrice.raw', c ->> '$.lastPrice') AS DOUBLE) AS last_price,
        TRY_CAST(coalesce(c ->> '$.bid.raw', c ->> '$.bid') AS DOUBLE) AS bid,
        TRY_CAST(coalesce(c ->> '$.ask.raw', c ->> '$.ask') AS DOUBLE) AS ask,
        TRY_CAST(coalesce(c ->> '$.change.raw', c ->> '$.change') AS DOUBLE) AS change,
        TRY_CAST(coalesce(c ->> '$.percentChange.raw', c ->> '$.percentChange') AS DOUBLE) AS percent_change,
        CAST(TRY_CAST(coalesce(c ->> '$.volume.raw', c ->> '$.volume') AS DOUBLE) AS BIGINT) AS volume,
        CAST(TRY_CAST(coalesce(c ->> '$.openInterest.raw', c ->> '$.openInterest') AS DOUBLE) AS BIGINT) AS open_interest,
        TRY_CAST(coalesce(c ->> '$.impliedVolatility.raw', c ->> '$.impliedVolatility') AS DOUBLE) AS implied_volatility,
        TRY_CAST(coalesce(c ->> '$.inTheMoney.raw', c ->> '$.inTheMoney') AS BOOLEAN) AS in_the_money,
        coalesce(c ->> '$.contractSize.raw', c ->> '$.contractSize') AS contract_size,
        coalesce(c ->> '$.currency.raw', c ->> '$.currency') AS currency
    FROM items WHERE json_type(c) = 'OBJECT'
)
SELECT symbol, contract_symbol, side, expiration, last_trade_date, strike, last_price, bid, ask, change,
    percent_change, volume, open_interest, implied_volatility, in_the_money, contract_size, currency
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, side, contract_symbol ORDER BY i DESC) AS rn FROM typed
) WHERE rn = 1
