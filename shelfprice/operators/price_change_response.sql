-- Weeks in which a product's most frequent price differs from that of its latest earlier week with sales.
WITH latest AS (
    SELECT ph_id, max(loaded_at) AS loaded_at FROM price_history GROUP BY ph_id
), lines AS (
    SELECT DISTINCT p.*, trim(k.product_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS product_name
    FROM price_history p JOIN latest l ON p.ph_id = l.ph_id AND p.loaded_at = l.loaded_at
    JOIN product k ON p.product_id = k.product_id
    WHERE p.price IS NOT NULL AND k.product_name IS NOT NULL
), usual AS (
    SELECT product_name, quantile_disc(price, 0.5) AS usual_price
    FROM lines WHERE price > 0 AND isfinite(price) GROUP BY product_name
), plausible AS (
    SELECT product_name, date_trunc('week', date) AS week_start, CAST(price AS DECIMAL(18, 2)) AS price,
           CAST(sales_qty_base AS DECIMAL(9, 3)) * CAST(sales_qty AS DECIMAL(10, 0)) AS volume
    FROM lines JOIN usual USING (product_name)
    WHERE date IS NOT NULL AND product_name <> '' AND isfinite(price) AND price > 0
      AND CAST(price AS DOUBLE) < 10 * CAST(usual_price AS DOUBLE) AND 10 * CAST(price AS DOUBLE) > CAST(usual_price AS DOUBLE)
), prices AS (
    SELECT product_name, week_start, price, count(*) AS n, sum(volume) AS volume, sum(volume * price) AS revenue
    FROM plausible GROUP BY ALL
), weeks AS (
    SELECT product_name, week_start, arg_min(price, (-n, price)) AS price,
           CAST(coalesce(sum(volume), 0) AS DOUBLE) AS sales_amount, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue
    FROM prices GROUP BY ALL
), pairs AS (
    SELECT *, lag(week_start) OVER w AS prev_week_start, lag(price) OVER w AS prev_price,
           lag(sales_amount) OVER w AS prev_sales_amount, lag(revenue) OVER w AS prev_revenue
    FROM weeks WINDOW w AS (PARTITION BY product_name ORDER BY week_start)
)
SELECT product_name, CAST(week_start AS DATE) AS week_start, CAST(price AS DOUBLE) AS price, sales_amount, revenue,
       CAST(prev_week_start AS DATE) AS prev_week_start, CAST(prev_price AS DOUBLE) AS prev_price, prev_sales_amount, prev_revenue
FROM pairs WHERE price <> prev_price
