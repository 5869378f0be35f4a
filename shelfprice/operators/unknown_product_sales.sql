-- Product ids of current lines that no product row has, with line counts and date range.
WITH latest AS (
    SELECT ph_id, max(loaded_at) AS loaded_at FROM price_history GROUP BY ph_id
), cur AS (
    SELECT DISTINCT p.*
    FROM price_history p JOIN latest l ON p.ph_id = l.ph_id AND p.loaded_at = l.loaded_at
)
SELECT product_id, count(*) AS n_lines, min(date) AS first_date, max(date) AS last_date
FROM cur
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)
GROUP BY product_id
