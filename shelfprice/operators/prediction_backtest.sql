-- Each kept recommendation against the average price charged in the following 7 days.
WITH latest AS (
    SELECT ph_id, max(loaded_at) AS loaded_at FROM price_history GROUP BY ph_id
), cur AS (
    SELECT DISTINCT p.*
    FROM price_history p JOIN latest l ON p.ph_id = l.ph_id AND p.loaded_at = l.loaded_at
), kp AS (
    SELECT product_id, trim(product_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS product_name,
           category_id
    FROM product
), totals AS (
    SELECT k.product_name, c.date, count(*) AS n_lines,
           sum(CAST(c.sales_qty_base AS DECIMAL(9, 3)) * CAST(c.sales_qty AS DECIMAL(10, 0))
               * CAST(c.price AS DECIMAL(18, 2))) AS rev_d,
           sum(CAST(c.sales_qty_base AS DECIMAL(9, 3)) * CAST(c.sales_qty AS DECIMAL(10, 0))) AS vol_d
    FROM cur c JOIN kp k ON c.product_id = k.product_id
    WHERE c.date IS NOT NULL AND k.product_name IS NOT NULL AND k.product_name <> ''
    GROUP BY k.product_name, c.date
), daily AS (
    SELECT product_name, date, CAST(rev_d AS DOUBLE) AS revenue, CAST(vol_d AS DOUBLE) AS sales_amount,
           CAST(sign(CAST(rev_d * 100000 AS HUGEINT))
                * ((2 * abs(CAST(rev_d * 100000 AS HUGEINT)) * CAST(100000000000000 AS HUGEINT)
                    + CAST(vol_d * 1000 AS HUGEINT)) // (2 * CAST(vol_d * 1000 AS HUGEINT))) AS DOUBLE) / 1e16 AS price
    FROM totals WHERE vol_d > 0 AND rev_d IS NOT NULL
), preds AS (
    SELECT pph_id, date, price, product_id FROM (
        SELECT *, row_number() OVER (PARTITION BY date, product_id, CASE WHEN price = 0 THEN 0.0 ELSE price END
                                     ORDER BY pph_id) AS k
        FROM price_prediction_history
    ) WHERE k = 1 AND product_id IS NOT NULL
), coded AS (
    SELECT TRY_CAST(product_name AS BIGINT) AS code, date, revenue, sales_amount FROM daily
    WHERE regexp_full_match(product_name, '[0-9]+') AND TRY_CAST(product_name AS BIGINT) IS NOT NULL
)
SELECT p.pph_id, p.product_id, p.date, CAST(p.price AS DOUBLE) AS price, CAST(count(c.date) AS INTEGER) AS n_days,
       sum(c.revenue) / sum(c.sales_amount) AS realized_price,
       CAST(p.price AS DOUBLE) - sum(c.revenue) / sum(c.sales_amount) AS gap
FROM preds p LEFT JOIN coded c ON c.code = p.product_id AND c.date >= p.date AND c.date < p.date + INTERVAL 7 DAY
GROUP BY p.pph_id, p.product_id, p.date, p.price
