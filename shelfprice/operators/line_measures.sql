-- Exact volume and revenue of every current line: price to cents, pack fraction to thousandths.
WITH latest AS (
    SELECT ph_id, max(loaded_at) AS loaded_at FROM price_history GROUP BY ph_id
), cur AS (
    SELECT DISTINCT p.*
    FROM price_history p JOIN latest l ON p.ph_id = l.ph_id AND p.loaded_at = l.loaded_at
)
SELECT ph_id, date, product_id,
       CAST(CAST(price AS DECIMAL(18, 2)) AS DOUBLE) AS price,
       CAST(CAST(sales_qty_base AS DECIMAL(9, 3)) * CAST(sales_qty AS DECIMAL(10, 0)) AS DOUBLE) AS sales_amount,
       CAST(CAST(sales_qty_base AS DECIMAL(9, 3)) * CAST(sales_qty AS DECIMAL(10, 0))
            * CAST(price AS DECIMAL(18, 2)) AS DOUBLE) AS revenue
FROM cur
