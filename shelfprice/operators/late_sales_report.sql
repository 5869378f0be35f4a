-- Per weekly run 2022-03-07 .. 2023-06-26: window lines and those loaded at or after the run.
WITH latest AS (
    SELECT ph_id, max(loaded_at) AS loaded_at FROM price_history GROUP BY ph_id
), cur AS (
    SELECT DISTINCT p.*
    FROM price_history p JOIN latest l ON p.ph_id = l.ph_id AND p.loaded_at = l.loaded_at
), kp AS (
    SELECT product_id, trim(product_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS product_name,
           category_id
    FROM product
), runs AS (
    SELECT CAST(ts AS DATE) AS as_of FROM generate_series(DATE '2022-03-07', DATE '2023-06-26', INTERVAL 7 DAY) r(ts)
), counted AS (
    SELECT r.as_of, count(c.ph_id) AS window_lines,
           count(c.ph_id) FILTER (WHERE c.loaded_at >= CAST(r.as_of AS TIMESTAMP)) AS late_lines
    FROM runs r LEFT JOIN cur c
      ON c.date >= r.as_of - INTERVAL 434 DAY AND c.date < r.as_of - INTERVAL 399 DAY
    GROUP BY r.as_of
)
SELECT as_of, window_lines, late_lines,
       CASE WHEN window_lines > 0 THEN late_lines / window_lines END AS late_share
FROM counted
