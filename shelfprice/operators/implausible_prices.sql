-- Current lines whose price is no positive number or ten times above or below the median of the product's positive prices.
WITH latest AS (
    SELECT ph_id, max(loaded_at) AS loaded_at FROM price_history GROUP BY ph_id
), lines AS (
    SELECT DISTINCT p.ph_id, p.date, p.price, trim(k.product_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS product_name
    FROM price_history p JOIN latest l ON p.ph_id = l.ph_id AND p.loaded_at = l.loaded_at
    JOIN product k ON p.product_id = k.product_id
    WHERE p.price IS NOT NULL AND k.product_name IS NOT NULL
), usual AS (
    SELECT product_name, quantile_disc(price, 0.5) AS usual_price
    FROM lines WHERE price > 0 AND isfinite(price) GROUP BY product_name
)
SELECT ph_id, product_name, date, price, usual_price
FROM lines LEFT JOIN usual USING (product_name)
WHERE product_name <> '' AND (NOT isfinite(price) OR price <= 0 OR CAST(price AS DOUBLE) >= 10 * CAST(usual_price AS DOUBLE)
                              OR 10 * CAST(price AS DOUBLE) <= CAST(usual_price AS DOUBLE))
