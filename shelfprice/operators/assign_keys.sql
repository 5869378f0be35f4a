-- Keys continuing the prediction table for the priced catalogue rows of 2023-06-01, in name order.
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
), path AS (
    SELECT w.product_name, w.t, w.date, w.demand, w.triggered, w.isum / w.icount AS mean,
           h0.p_opt AS price, 0 AS h,
           CASE WHEN w.triggered THEN NULL ELSE h0.p_opt END AS next_price_raw
    FROM walk w JOIN hyp h0 ON h0.product_name = w.product_name AND h0.h = 0
    WHERE w.t = 0
    UNION ALL
    SELECT w.product_name, w.t, w.date, w.demand, w.triggered, w.isum / w.icount,
           s.p_next, s.h_next, NULL
    FROM path p
    JOIN walk w ON w.product_name = p.product_name AND w.t = p.t + 1
    JOIN LATERAL (
        SELECT CASE WHEN p.triggered AND c.h IS NOT NULL THEN c.p_opt ELSE p.price END AS p_next,
               CASE WHEN p.triggered AND c.h IS NOT NULL THEN c.h ELSE p.h END AS h_next
        FROM (SELECT 1) one
        LEFT JOIN (
            SELECT g.h, g.p_opt FROM hyp g
            WHERE g.product_name = p.product_name AND g.a <> 0 AND NOT isnan(abs(p.mean - (g.b + g.a * p.price)))
              AND abs(p.mean - (g.b + g.a * p.price)) <= (
                  SELECT min(abs(p.mean - (m.b + m.a * p.price))) * (1 + 1e-9) + 1e-9 FROM hyp m
                  WHERE m.product_name = p.product_name AND m.a <> 0
                    AND NOT isnan(abs(p.mean - (m.b + m.a * p.price))))
            ORDER BY g.h LIMIT 1
        ) c ON true
    ) s ON true
), last AS (
    SELECT p.*, count(*) OVER (PARTITION BY p.product_name) AS n_days,
           row_number() OVER (PARTITION BY p.product_name ORDER BY p.t DESC) AS back
    FROM path p
), chosen AS (
    SELECT l.product_name, l.price, l.h, l.n_days, l.triggered, l.mean, g.a, g.b,
           (SELECT c.p_opt FROM hyp c WHERE c.product_name = l.product_name AND c.a <> 0
                AND NOT isnan(abs(l.mean - (c.b + c.a * l.price)))
                AND abs(l.mean - (c.b + c.a * l.price)) <= (
                    SELECT min(abs(l.mean - (m.b + m.a * l.price))) * (1 + 1e-9) + 1e-9 FROM hyp m
                    WHERE m.product_name = l.product_name AND m.a <> 0
                      AND NOT isnan(abs(l.mean - (m.b + m.a * l.price))))
            ORDER BY c.h LIMIT 1) AS best_p
    FROM last l JOIN hyp g ON g.product_name = l.product_name AND g.h = l.h
    WHERE l.back = 1
), rec AS (
    SELECT product_name, price, CASE WHEN triggered AND best_p IS NOT NULL THEN best_p ELSE price END AS next_price,
           coalesce(a < 0 AND b > 0, false) AS is_valid, CAST(n_days AS INTEGER) AS n_days
    FROM chosen
), counts AS (
    SELECT product_name, sum(n_lines) AS n_lines FROM totals GROUP BY product_name
), ndays AS (
    SELECT product_name, count(*) AS n_days, min(price) AS lo, max(price) AS hi FROM daily GROUP BY product_name
), priced AS (
    SELECT r.product_name, r.price FROM rec r WHERE r.price IS NOT NULL
)
SELECT (SELECT coalesce(max(pph_id), 0) FROM price_prediction_history)
           + row_number() OVER (ORDER BY product_name) AS pph_id,
       DATE '2023-06-01' AS date, CAST(price AS FLOAT) AS price,
       CASE WHEN regexp_full_match(product_name, '[0-9]+') THEN TRY_CAST(product_name AS BIGINT) END AS product_id
FROM priced
