-- Current lines with the product's name and category as stored (inner join on product_id).
WITH latest AS (
    SELECT ph_id, max(loaded_at) AS loaded_at FROM price_history GROUP BY ph_id
), cur AS (
    SELECT DISTINCT p.*
    FROM price_history p JOIN latest l ON p.ph_id = l.ph_id AND p.loaded_at = l.loaded_at
)
SELECT c.*, pr.product_name, pr.category_id
FROM cur c JOIN product pr ON c.product_id = pr.product_id
