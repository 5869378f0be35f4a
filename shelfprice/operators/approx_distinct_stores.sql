-- Lines and distinct stores per product and Monday-started sales week.
WITH latest AS (
    SELECT ph_id, max(loaded_at) AS loaded_at FROM price_history GROUP BY ph_id
), cur AS (
    SELECT DISTINCT p.*
    FROM price_history p JOIN latest l ON p.ph_id = l.ph_id AND p.loaded_at = l.loaded_at
), kp AS (
    SELECT product_id, trim(product_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS product_name,
           category_id
    FROM product
)
SELECT k.product_name, CAST(date_trunc('week', c.date) AS DATE) AS week_start, count(*) AS n_lines,
       count(DISTINCT c.store_location_id) AS n_stores
FROM cur c JOIN kp k ON c.product_id = k.product_id
WHERE c.date IS NOT NULL AND c.store_location_id IS NOT NULL
  AND k.product_name IS NOT NULL AND k.product_name <> ''
GROUP BY 1, 2
