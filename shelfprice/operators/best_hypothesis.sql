-- Per fitted product and window day: the candidate line closest to that day's demand.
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
), sums AS (
    SELECT product_name, count(*) AS n, min(price) AS x_min, max(price) AS x_max,
           regr_sxx(sales_amount, price) AS sxx, regr_sxy(sales_amount, price) AS sxy,
           regr_avgx(sales_amount, price) AS mx, regr_avgy(sales_amount, price) AS my,
           regr_syy(sales_amount, price) AS syy, min(sales_amount) AS y_min, max(sales_amount) AS y_max
    FROM daily GROUP BY product_name
), coef AS (
    SELECT *, CASE WHEN y_min = y_max OR abs(sxy) <= sqrt(sxx * syy) * 1e-12 THEN 0.0 ELSE sxy / sxx END AS slope,
           CASE WHEN y_min = y_max THEN y_min
                WHEN abs(sxy) <= sqrt(sxx * syy) * 1e-12 THEN my ELSE my - sxy / sxx * mx END AS intercept
    FROM sums WHERE n >= 3 AND x_min < x_max
), resid AS (
    SELECT c.product_name, sum((d.sales_amount - (c.intercept + c.slope * d.price))
                               * (d.sales_amount - (c.intercept + c.slope * d.price))) AS sse
    FROM coef c JOIN daily d ON c.product_name = d.product_name GROUP BY c.product_name
), fit AS (
    SELECT c.product_name, CAST(c.n AS INTEGER) AS n_days, c.slope, c.intercept,
           sqrt(r.sse / (c.n - 2) / c.sxx) AS slope_se,
           sqrt(r.sse / (c.n - 2) / c.sxx) * sqrt(c.sxx / c.n + c.mx * c.mx) AS intercept_se
    FROM coef c JOIN resid r ON c.product_name = r.product_name
), grid AS (
    SELECT product_name, CAST(h AS INTEGER) AS h,
           CASE WHEN abs((slope - slope_se) + (h // 5) * (slope_se * 2 / 3)) <= (abs(slope) + slope_se) * 1e-12
                THEN 0.0 ELSE (slope - slope_se) + (h // 5) * (slope_se * 2 / 3) END AS a,
           (intercept - intercept_se) + (h % 5) * (intercept_se * 2 / 4) AS b
    FROM fit, range(20) AS r(h)
), hyp AS (
    SELECT product_name, h, a, b, CASE WHEN a = 0 THEN NULL ELSE -b / (a * 2) END AS p_opt FROM grid
), scored AS (
    SELECT d.product_name, d.date, g.h, abs(d.sales_amount - (g.b + g.a * d.price)) AS error, g.p_opt
    FROM daily d JOIN fit f ON d.product_name = f.product_name
    LEFT JOIN hyp g ON d.product_name = g.product_name AND g.a <> 0
), tied AS (
    SELECT *, min(error) OVER (PARTITION BY product_name, date) AS best FROM scored
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_name, date
                                 ORDER BY CASE WHEN error <= best * (1 + 1e-9) + 1e-9 THEN 0 ELSE 1 END, h) AS pick
    FROM tied
)
SELECT product_name, date, h, error, p_opt FROM ranked WHERE pick = 1
