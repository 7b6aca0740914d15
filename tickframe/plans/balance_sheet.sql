WITH facts AS (
    SELECT symbol, freq, metric, as_of, value FROM (
        SELECT symbol, freq, metric, as_of, v AS value,
            row_number() OVER (PARTITION BY symbol, freq, metric, as_of ORDER BY fetched_at DESC, v DESC NULLS LAST) AS rn
        FROM (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM statement_facts)
    ) WHERE rn = 1
),
periods AS (
    SELECT DISTINCT symbol, as_of FROM facts WHERE freq = 'annual' AND as_of > DATE '2016-12-31'
),
lines AS (
    SELECT DISTINCT line_no, metric FROM statement_lines WHERE statement = 'balance'
)
SELECT p.symbol, p.as_of, CAST(l.line_no AS INTEGER) AS line_no, l.metric, f.value
FROM periods p
CROSS JOIN lines l
LEFT JOIN facts f ON f.symbol = p.symbol AND f.as_of = p.as_of AND f.metric = l.metric AND f.freq = 'annual'
