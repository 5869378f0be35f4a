-- Run-log records per date and job name trimmed, lower-cased, one '_manual' removed.
SELECT dt, regexp_replace(lower(trim(dag_id)), '_manual$', '') AS dag_id, count(*) AS n_records
FROM dag_runs GROUP BY 1, 2
