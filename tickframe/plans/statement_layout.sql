WITH RECURSIVE facts AS (
    SELECT symbol, freq, metric, as_of, value FROM (
        SELECT symbol, freq, metric, as_of, v AS value,
            row_number() OVER (PARTITION BY symbol, freq, metric, as_of ORDER BY fetched_at DESC, v DESC NULLS LAST) AS rn
        FROM (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM statement_facts)
    ) WHERE rn = 1
),
cat AS (
    SELECT DISTINCT line_no, metric, parent_metric, depth FROM statement_lines WHERE statement = 'income'
),
walk(metric, depth, path, up) AS (
    SELECT metric, depth, [line_no], parent_metric FROM cat
    UNION ALL
    SELECT w.metric, w.depth, list_prepend(c.line_no, w.path), c.parent_metric
    FROM walk w JOIN cat c ON w.up = c.metric
),
paths AS (
    SELECT metric, any_value(depth) AS depth, arg_max(path, len(path)) AS path FROM walk GROUP BY metric
),
annual AS (
    SELECT f.*, row_number() OVER (PARTITION BY symbol, metric ORDER BY as_of DESC) AS n
    FROM facts f WHERE freq = 'annual' AND metric IN (SELECT metric FROM paths)
),
ttm_facts AS (
    SELECT symbol, metric, as_of AS t_as_of, value AS t_value FROM (
        SELECT f.*, row_number() OVER (PARTITION BY symbol, metric ORDER BY as_of DESC) AS n
        FROM facts f WHERE freq = 'trailing'
    ) WHERE n = 1
),
rows_ AS (
    SELECT a.symbol, a.metric,
        CASE WHEN a.n = 1 AND t.t_as_of IS NOT NULL THEN t.t_as_of ELSE a.as_of END AS as_of,
        CASE WHEN a.n = 1 AND t.t_as_of IS NOT NULL THEN t.t_value ELSE a.value END AS value
    FROM annual a LEFT JOIN ttm_facts t USING (symbol, metric)
)
SELECT r.symbol, r.metric, r.as_of, CAST(p.depth AS INTEGER) AS depth,
    CAST(row_number() OVER (PARTITION BY r.symbol ORDER BY p.path, r.as_of DESC) AS INTEGER) AS position,
    r.value
FROM rows_ r JOIN paths p USING (metric)
