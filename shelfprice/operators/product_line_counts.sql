-- Lines per trimmed product name in the window [2022-03-24, 2022-04-28) of 2023-06-01.
WITH latest AS (
    SELECT ph_id, max(loaded_at) AS loaded_at FROM price_history GROUP BY ph_id
), cur AS (
    SELECT DISTINCT p.*
    FROM price_history p JOIN latest l ON p.ph_id = l.ph_id AND p.loaded_at = l.loaded_at
), kp AS (
    SELECT product_id, trim(product_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS product_name
    FROM product
)
SELECT k.product_name, count(*) AS n_lines
FROM cur c JOIN kp k ON c.product_id = k.product_id
WHERE c.date >= DATE '2022-03-24' AND c.date < DATE '2022-04-28'
  AND k.product_name IS NOT NULL AND k.product_name <> ''
GROUP BY k.product_name
