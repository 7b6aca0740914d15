SELECT metric, regexp_replace(metric, '([^A-Z])([A-Z])', '\1 \2', 'g') AS label
FROM (SELECT DISTINCT metric FROM statement_lines)
