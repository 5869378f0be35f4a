-- Repricing phase of each window day from iterated logarithms of T = days + 1.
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
), numbered AS (
    SELECT product_name, date, CAST(row_number() OVER (PARTITION BY product_name ORDER BY date) - 1 AS INTEGER) AS t,
           CAST(count(*) OVER (PARTITION BY product_name) + 1 AS DOUBLE) AS tt
    FROM daily
), logs AS (
    SELECT *, CASE WHEN tt > 0 THEN ln(tt) ELSE 0 END AS l1 FROM numbered
), logs2 AS (
    SELECT *, CASE WHEN l1 > 0 THEN ln(l1) ELSE 0 END AS l2 FROM logs
), logs3 AS (
    SELECT *, CASE WHEN l2 > 0 THEN ln(l2) ELSE 0 END AS l3 FROM logs2
), lens AS (
    SELECT *, greatest(0, CAST(2 * ceil(l3) AS INTEGER)) AS n0, greatest(0, CAST(2 * ceil(l2) AS INTEGER)) AS n1,
           greatest(0, CAST(2 * ceil(l1) AS INTEGER)) AS n2
    FROM logs3
)
SELECT product_name, t, date,
       CASE WHEN t < n0 THEN 0 WHEN t < n0 + n1 THEN 1 WHEN t < n0 + n1 + n2 THEN 2 ELSE 3 END AS phase
FROM lens
