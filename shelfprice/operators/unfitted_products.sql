-- Window products without a least-squares fit, with the reason.
WITH latest AS (
    SELECT ph_id, max(loaded_at) AS loaded_at FROM price_history GROUP BY ph_id
), cur AS (
    SELECT DISTINCT p.*
    FROM price_history p JOIN latest l ON p.ph_id = l.ph_id AND p.loaded_at = l.loaded_at
    WHERE p.date >= DATE '2022-03-24' AND p.date < DATE '2022-04-28'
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
), counts AS (
    SELECT product_name, sum(n_lines) AS n_lines FROM totals GROUP BY product_name
), days AS (
    SELECT product_name, count(*) AS n_days, min(price) AS lo, max(price) AS hi FROM daily GROUP BY product_name
)
SELECT c.product_name, CAST(coalesce(d.n_days, 0) AS INTEGER) AS n_days,
       CASE WHEN coalesce(d.n_days, 0) < 3 THEN 'too_few_days' ELSE 'constant_price' END AS reason
FROM counts c LEFT JOIN days d ON c.product_name = d.product_name
WHERE NOT (coalesce(d.n_days, 0) >= 3 AND d.lo < d.hi)
