-- Days whose demand moved more than 5 % from the demand at the last flag.
WITH RECURSIVE latest AS (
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
), days AS (
    SELECT product_name, date, price, sales_amount AS demand,
           CAST(row_number() OVER (PARTITION BY product_name ORDER BY date) - 1 AS INTEGER) AS t
    FROM daily
), walk AS (
    SELECT product_name, t, date, demand, demand AS anchor, false AS triggered, demand AS next_anchor,
           0 AS segment, demand AS isum, 1 AS icount
    FROM days WHERE t = 0
    UNION ALL
    SELECT d.product_name, d.t, d.date, d.demand, w.next_anchor,
           abs(w.next_anchor / d.demand - 1) > 0.05,
           CASE WHEN abs(w.next_anchor / d.demand - 1) > 0.05 THEN d.demand ELSE w.next_anchor END,
           w.segment + CASE WHEN w.triggered THEN 1 ELSE 0 END,
           CASE WHEN w.triggered THEN d.demand ELSE w.isum + d.demand END,
           CASE WHEN w.triggered THEN 1 ELSE w.icount + 1 END
    FROM walk w JOIN days d ON d.product_name = w.product_name AND d.t = w.t + 1
)
SELECT product_name, t, date, demand, anchor, triggered FROM walk
