"""SQL statements of the upgrade-log jobs, over the stored tables by name."""

_CLEANED = r"""
SELECT log_id, instance_id, step, line_no, regexp_replace(line, '<[^>\n]*>', '', 'g') AS line FROM migration_logs
"""

CLEAN_MIGRATION_LOGS_SQL = f"""
SELECT log_id, instance_id, line_no, line FROM ({_CLEANED})
WHERE line <> '' AND NOT starts_with(line, '<!--') AND NOT suffix(line, '-->')
"""

MIGRATION_LOG_ERRORS_SQL = f"""
WITH logs AS (SELECT DISTINCT log_id, instance_id, step FROM migration_logs),
c AS ({CLEAN_MIGRATION_LOGS_SQL}),
agg AS (
  SELECT log_id, count(*) AS lines, count(*) FILTER (WHERE contains(lower(line), 'error')) AS error_lines,
         arg_min(line, line_no) FILTER (WHERE contains(lower(line), 'error')) AS first_error
  FROM c GROUP BY log_id
)
SELECT l.log_id, l.instance_id, l.step, coalesce(a.lines, 0) AS lines, coalesce(a.error_lines, 0) AS error_lines,
       a.first_error
FROM logs l LEFT JOIN agg a USING (log_id)
"""
