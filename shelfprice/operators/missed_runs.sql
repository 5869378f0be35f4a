-- Weekly slots 2022-03-07 .. 2023-06-26 of the two pricing jobs with no matching record.
WITH slots AS (
    SELECT j.dag_id, CAST(d.expected_dt AS DATE) AS expected_dt
    FROM (VALUES ('weekly_pricing_ols'), ('weekly_pricing_glm')) j(dag_id),
         generate_series(DATE '2022-03-07', DATE '2023-06-26', INTERVAL 7 DAY) d(expected_dt)
), runs AS (
    SELECT regexp_replace(lower(trim(dag_id)), '_manual$', '') AS dag_id, dt FROM dag_runs
)
SELECT s.dag_id, s.expected_dt FROM slots s
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.dag_id = s.dag_id
                  AND r.dt >= s.expected_dt AND r.dt < s.expected_dt + INTERVAL 7 DAY)
