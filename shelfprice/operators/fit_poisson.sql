-- Penalised identity-link Poisson fits on training days (seed 0), ten rounds unrolled.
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
), pts AS (
    SELECT product_name, date, price AS x, sales_amount AS y FROM daily
    WHERE ('0x' || substr(md5('0|' || product_name || '|' || strftime(date, '%Y-%m-%d')), 1, 8))::UBIGINT % 100 < 70
), eligible AS (
    SELECT product_name, count(*) AS n FROM pts GROUP BY product_name HAVING count(*) >= 3 AND min(x) < max(x)
), m0 AS (
    SELECT p.product_name, avg(p.x) AS mx, avg(greatest(p.y, 0.1)) AS mz
    FROM pts p JOIN eligible e ON e.product_name = p.product_name GROUP BY p.product_name
), c0 AS (
    SELECT m.product_name, m.mx, m.mz, avg((p.x - m.mx) * (p.x - m.mx)) AS varx,
           avg((p.x - m.mx) * (greatest(p.y, 0.1) - m.mz)) AS cov,
           sqrt(avg((greatest(p.y, 0.1) - m.mz) * (greatest(p.y, 0.1) - m.mz))) AS sdz
    FROM m0 m JOIN pts p ON p.product_name = m.product_name GROUP BY m.product_name, m.mx, m.mz
), s0 AS (
    SELECT product_name,
           CASE WHEN sdz = 0 THEN 0.0 ELSE cov / (varx * (1 + 0.3 / sdz)) END AS a,
           mz - CASE WHEN sdz = 0 THEN 0.0 ELSE cov / (varx * (1 + 0.3 / sdz)) END * mx AS b,
           false AS done, CAST(NULL AS DOUBLE) AS W, CAST(NULL AS DOUBLE) AS mwx, CAST(NULL AS DOUBLE) AS vwx
    FROM c0
), w1 AS (
    SELECT s.product_name, p.x, p.y, 1.0 / greatest(s.b + s.a * p.x, 1e-16) AS w
    FROM s0 s JOIN pts p ON p.product_name = s.product_name WHERE NOT s.done
), m1 AS (
    SELECT product_name, sum(w) AS W, sum(w * x) / sum(w) AS mwx, sum(w * y) / sum(w) AS mwy FROM w1 GROUP BY product_name
), c1 AS (
    SELECT m.product_name, m.W, m.mwx, m.mwy, sum(w.w * (w.x - m.mwx) * (w.x - m.mwx)) / m.W AS vwx,
           sum(w.w * (w.x - m.mwx) * (w.y - m.mwy)) / m.W AS cwxy
    FROM m1 m JOIN w1 w ON w.product_name = m.product_name GROUP BY m.product_name, m.W, m.mwx, m.mwy
), s1 AS (
    SELECT s.product_name,
           CASE WHEN s.done THEN s.a ELSE c.cwxy / (c.vwx + 0.3) END AS a,
           CASE WHEN s.done THEN s.b ELSE c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx END AS b,
           CASE WHEN s.done THEN true
                ELSE abs(c.cwxy / (c.vwx + 0.3) - s.a) <= abs(s.a) * 1e-6
                     AND abs(c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx - s.b) <= abs(s.b) * 1e-6 END AS done,
           CASE WHEN s.done THEN s.W ELSE c.W END AS W,
           CASE WHEN s.done THEN s.mwx ELSE c.mwx END AS mwx,
           CASE WHEN s.done THEN s.vwx ELSE c.vwx END AS vwx
    FROM s0 s LEFT JOIN c1 c ON c.product_name = s.product_name
), w2 AS (
    SELECT s.product_name, p.x, p.y, 1.0 / greatest(s.b + s.a * p.x, 1e-16) AS w
    FROM s1 s JOIN pts p ON p.product_name = s.product_name WHERE NOT s.done
), m2 AS (
    SELECT product_name, sum(w) AS W, sum(w * x) / sum(w) AS mwx, sum(w * y) / sum(w) AS mwy FROM w2 GROUP BY product_name
), c2 AS (
    SELECT m.product_name, m.W, m.mwx, m.mwy, sum(w.w * (w.x - m.mwx) * (w.x - m.mwx)) / m.W AS vwx,
           sum(w.w * (w.x - m.mwx) * (w.y - m.mwy)) / m.W AS cwxy
    FROM m2 m JOIN w2 w ON w.product_name = m.product_name GROUP BY m.product_name, m.W, m.mwx, m.mwy
), s2 AS (
    SELECT s.product_name,
           CASE WHEN s.done THEN s.a ELSE c.cwxy / (c.vwx + 0.3) END AS a,
           CASE WHEN s.done THEN s.b ELSE c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx END AS b,
           CASE WHEN s.done THEN true
                ELSE abs(c.cwxy / (c.vwx + 0.3) - s.a) <= abs(s.a) * 1e-6
                     AND abs(c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx - s.b) <= abs(s.b) * 1e-6 END AS done,
           CASE WHEN s.done THEN s.W ELSE c.W END AS W,
           CASE WHEN s.done THEN s.mwx ELSE c.mwx END AS mwx,
           CASE WHEN s.done THEN s.vwx ELSE c.vwx END AS vwx
    FROM s1 s LEFT JOIN c2 c ON c.product_name = s.product_name
), w3 AS (
    SELECT s.product_name, p.x, p.y, 1.0 / greatest(s.b + s.a * p.x, 1e-16) AS w
    FROM s2 s JOIN pts p ON p.product_name = s.product_name WHERE NOT s.done
), m3 AS (
    SELECT product_name, sum(w) AS W, sum(w * x) / sum(w) AS mwx, sum(w * y) / sum(w) AS mwy FROM w3 GROUP BY product_name
), c3 AS (
    SELECT m.product_name, m.W, m.mwx, m.mwy, sum(w.w * (w.x - m.mwx) * (w.x - m.mwx)) / m.W AS vwx,
           sum(w.w * (w.x - m.mwx) * (w.y - m.mwy)) / m.W AS cwxy
    FROM m3 m JOIN w3 w ON w.product_name = m.product_name GROUP BY m.product_name, m.W, m.mwx, m.mwy
), s3 AS (
    SELECT s.product_name,
           CASE WHEN s.done THEN s.a ELSE c.cwxy / (c.vwx + 0.3) END AS a,
           CASE WHEN s.done THEN s.b ELSE c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx END AS b,
           CASE WHEN s.done THEN true
                ELSE abs(c.cwxy / (c.vwx + 0.3) - s.a) <= abs(s.a) * 1e-6
                     AND abs(c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx - s.b) <= abs(s.b) * 1e-6 END AS done,
           CASE WHEN s.done THEN s.W ELSE c.W END AS W,
           CASE WHEN s.done THEN s.mwx ELSE c.mwx END AS mwx,
           CASE WHEN s.done THEN s.vwx ELSE c.vwx END AS vwx
    FROM s2 s LEFT JOIN c3 c ON c.product_name = s.product_name
), w4 AS (
    SELECT s.product_name, p.x, p.y, 1.0 / greatest(s.b + s.a * p.x, 1e-16) AS w
    FROM s3 s JOIN pts p ON p.product_name = s.product_name WHERE NOT s.done
), m4 AS (
    SELECT product_name, sum(w) AS W, sum(w * x) / sum(w) AS mwx, sum(w * y) / sum(w) AS mwy FROM w4 GROUP BY product_name
), c4 AS (
    SELECT m.product_name, m.W, m.mwx, m.mwy, sum(w.w * (w.x - m.mwx) * (w.x - m.mwx)) / m.W AS vwx,
           sum(w.w * (w.x - m.mwx) * (w.y - m.mwy)) / m.W AS cwxy
    FROM m4 m JOIN w4 w ON w.product_name = m.product_name GROUP BY m.product_name, m.W, m.mwx, m.mwy
), s4 AS (
    SELECT s.product_name,
           CASE WHEN s.done THEN s.a ELSE c.cwxy / (c.vwx + 0.3) END AS a,
           CASE WHEN s.done THEN s.b ELSE c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx END AS b,
           CASE WHEN s.done THEN true
                ELSE abs(c.cwxy / (c.vwx + 0.3) - s.a) <= abs(s.a) * 1e-6
                     AND abs(c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx - s.b) <= abs(s.b) * 1e-6 END AS done,
           CASE WHEN s.done THEN s.W ELSE c.W END AS W,
           CASE WHEN s.done THEN s.mwx ELSE c.mwx END AS mwx,
           CASE WHEN s.done THEN s.vwx ELSE c.vwx END AS vwx
    FROM s3 s LEFT JOIN c4 c ON c.product_name = s.product_name
), w5 AS (
    SELECT s.product_name, p.x, p.y, 1.0 / greatest(s.b + s.a * p.x, 1e-16) AS w
    FROM s4 s JOIN pts p ON p.product_name = s.product_name WHERE NOT s.done
), m5 AS (
    SELECT product_name, sum(w) AS W, sum(w * x) / sum(w) AS mwx, sum(w * y) / sum(w) AS mwy FROM w5 GROUP BY product_name
), c5 AS (
    SELECT m.product_name, m.W, m.mwx, m.mwy, sum(w.w * (w.x - m.mwx) * (w.x - m.mwx)) / m.W AS vwx,
           sum(w.w * (w.x - m.mwx) * (w.y - m.mwy)) / m.W AS cwxy
    FROM m5 m JOIN w5 w ON w.product_name = m.product_name GROUP BY m.product_name, m.W, m.mwx, m.mwy
), s5 AS (
    SELECT s.product_name,
           CASE WHEN s.done THEN s.a ELSE c.cwxy / (c.vwx + 0.3) END AS a,
           CASE WHEN s.done THEN s.b ELSE c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx END AS b,
           CASE WHEN s.done THEN true
                ELSE abs(c.cwxy / (c.vwx + 0.3) - s.a) <= abs(s.a) * 1e-6
                     AND abs(c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx - s.b) <= abs(s.b) * 1e-6 END AS done,
           CASE WHEN s.done THEN s.W ELSE c.W END AS W,
           CASE WHEN s.done THEN s.mwx ELSE c.mwx END AS mwx,
           CASE WHEN s.done THEN s.vwx ELSE c.vwx END AS vwx
    FROM s4 s LEFT JOIN c5 c ON c.product_name = s.product_name
), w6 AS (
    SELECT s.product_name, p.x, p.y, 1.0 / greatest(s.b + s.a * p.x, 1e-16) AS w
    FROM s5 s JOIN pts p ON p.product_name = s.product_name WHERE NOT s.done
), m6 AS (
    SELECT product_name, sum(w) AS W, sum(w * x) / sum(w) AS mwx, sum(w * y) / sum(w) AS mwy FROM w6 GROUP BY product_name
), c6 AS (
    SELECT m.product_name, m.W, m.mwx, m.mwy, sum(w.w * (w.x - m.mwx) * (w.x - m.mwx)) / m.W AS vwx,
           sum(w.w * (w.x - m.mwx) * (w.y - m.mwy)) / m.W AS cwxy
    FROM m6 m JOIN w6 w ON w.product_name = m.product_name GROUP BY m.product_name, m.W, m.mwx, m.mwy
), s6 AS (
    SELECT s.product_name,
           CASE WHEN s.done THEN s.a ELSE c.cwxy / (c.vwx + 0.3) END AS a,
           CASE WHEN s.done THEN s.b ELSE c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx END AS b,
           CASE WHEN s.done THEN true
                ELSE abs(c.cwxy / (c.vwx + 0.3) - s.a) <= abs(s.a) * 1e-6
                     AND abs(c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx - s.b) <= abs(s.b) * 1e-6 END AS done,
           CASE WHEN s.done THEN s.W ELSE c.W END AS W,
           CASE WHEN s.done THEN s.mwx ELSE c.mwx END AS mwx,
           CASE WHEN s.done THEN s.vwx ELSE c.vwx END AS vwx
    FROM s5 s LEFT JOIN c6 c ON c.product_name = s.product_name
), w7 AS (
    SELECT s.product_name, p.x, p.y, 1.0 / greatest(s.b + s.a * p.x, 1e-16) AS w
    FROM s6 s JOIN pts p ON p.product_name = s.product_name WHERE NOT s.done
), m7 AS (
    SELECT product_name, sum(w) AS W, sum(w * x) / sum(w) AS mwx, sum(w * y) / sum(w) AS mwy FROM w7 GROUP BY product_name
), c7 AS (
    SELECT m.product_name, m.W, m.mwx, m.mwy, sum(w.w * (w.x - m.mwx) * (w.x - m.mwx)) / m.W AS vwx,
           sum(w.w * (w.x - m.mwx) * (w.y - m.mwy)) / m.W AS cwxy
    FROM m7 m JOIN w7 w ON w.product_name = m.product_name GROUP BY m.product_name, m.W, m.mwx, m.mwy
), s7 AS (
    SELECT s.product_name,
           CASE WHEN s.done THEN s.a ELSE c.cwxy / (c.vwx + 0.3) END AS a,
           CASE WHEN s.done THEN s.b ELSE c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx END AS b,
           CASE WHEN s.done THEN true
                ELSE abs(c.cwxy / (c.vwx + 0.3) - s.a) <= abs(s.a) * 1e-6
                     AND abs(c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx - s.b) <= abs(s.b) * 1e-6 END AS done,
           CASE WHEN s.done THEN s.W ELSE c.W END AS W,
           CASE WHEN s.done THEN s.mwx ELSE c.mwx END AS mwx,
           CASE WHEN s.done THEN s.vwx ELSE c.vwx END AS vwx
    FROM s6 s LEFT JOIN c7 c ON c.product_name = s.product_name
), w8 AS (
    SELECT s.product_name, p.x, p.y, 1.0 / greatest(s.b + s.a * p.x, 1e-16) AS w
    FROM s7 s JOIN pts p ON p.product_name = s.product_name WHERE NOT s.done
), m8 AS (
    SELECT product_name, sum(w) AS W, sum(w * x) / sum(w) AS mwx, sum(w * y) / sum(w) AS mwy FROM w8 GROUP BY product_name
), c8 AS (
    SELECT m.product_name, m.W, m.mwx, m.mwy, sum(w.w * (w.x - m.mwx) * (w.x - m.mwx)) / m.W AS vwx,
           sum(w.w * (w.x - m.mwx) * (w.y - m.mwy)) / m.W AS cwxy
    FROM m8 m JOIN w8 w ON w.product_name = m.product_name GROUP BY m.product_name, m.W, m.mwx, m.mwy
), s8 AS (
    SELECT s.product_name,
           CASE WHEN s.done THEN s.a ELSE c.cwxy / (c.vwx + 0.3) END AS a,
           CASE WHEN s.done THEN s.b ELSE c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx END AS b,
           CASE WHEN s.done THEN true
                ELSE abs(c.cwxy / (c.vwx + 0.3) - s.a) <= abs(s.a) * 1e-6
                     AND abs(c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx - s.b) <= abs(s.b) * 1e-6 END AS done,
           CASE WHEN s.done THEN s.W ELSE c.W END AS W,
           CASE WHEN s.done THEN s.mwx ELSE c.mwx END AS mwx,
           CASE WHEN s.done THEN s.vwx ELSE c.vwx END AS vwx
    FROM s7 s LEFT JOIN c8 c ON c.product_name = s.product_name
), w9 AS (
    SELECT s.product_name, p.x, p.y, 1.0 / greatest(s.b + s.a * p.x, 1e-16) AS w
    FROM s8 s JOIN pts p ON p.product_name = s.product_name WHERE NOT s.done
), m9 AS (
    SELECT product_name, sum(w) AS W, sum(w * x) / sum(w) AS mwx, sum(w * y) / sum(w) AS mwy FROM w9 GROUP BY product_name
), c9 AS (
    SELECT m.product_name, m.W, m.mwx, m.mwy, sum(w.w * (w.x - m.mwx) * (w.x - m.mwx)) / m.W AS vwx,
           sum(w.w * (w.x - m.mwx) * (w.y - m.mwy)) / m.W AS cwxy
    FROM m9 m JOIN w9 w ON w.product_name = m.product_name GROUP BY m.product_name, m.W, m.mwx, m.mwy
), s9 AS (
    SELECT s.product_name,
           CASE WHEN s.done THEN s.a ELSE c.cwxy / (c.vwx + 0.3) END AS a,
           CASE WHEN s.done THEN s.b ELSE c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx END AS b,
           CASE WHEN s.done THEN true
                ELSE abs(c.cwxy / (c.vwx + 0.3) - s.a) <= abs(s.a) * 1e-6
                     AND abs(c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx - s.b) <= abs(s.b) * 1e-6 END AS done,
           CASE WHEN s.done THEN s.W ELSE c.W END AS W,
           CASE WHEN s.done THEN s.mwx ELSE c.mwx END AS mwx,
           CASE WHEN s.done THEN s.vwx ELSE c.vwx END AS vwx
    FROM s8 s LEFT JOIN c9 c ON c.product_name = s.product_name
), w10 AS (
    SELECT s.product_name, p.x, p.y, 1.0 / greatest(s.b + s.a * p.x, 1e-16) AS w
    FROM s9 s JOIN pts p ON p.product_name = s.product_name WHERE NOT s.done
), m10 AS (
    SELECT product_name, sum(w) AS W, sum(w * x) / sum(w) AS mwx, sum(w * y) / sum(w) AS mwy FROM w10 GROUP BY product_name
), c10 AS (
    SELECT m.product_name, m.W, m.mwx, m.mwy, sum(w.w * (w.x - m.mwx) * (w.x - m.mwx)) / m.W AS vwx,
           sum(w.w * (w.x - m.mwx) * (w.y - m.mwy)) / m.W AS cwxy
    FROM m10 m JOIN w10 w ON w.product_name = m.product_name GROUP BY m.product_name, m.W, m.mwx, m.mwy
), s10 AS (
    SELECT s.product_name,
           CASE WHEN s.done THEN s.a ELSE c.cwxy / (c.vwx + 0.3) END AS a,
           CASE WHEN s.done THEN s.b ELSE c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx END AS b,
           CASE WHEN s.done THEN true
                ELSE abs(c.cwxy / (c.vwx + 0.3) - s.a) <= abs(s.a) * 1e-6
                     AND abs(c.mwy - c.cwxy / (c.vwx + 0.3) * c.mwx - s.b) <= abs(s.b) * 1e-6 END AS done,
           CASE WHEN s.done THEN s.W ELSE c.W END AS W,
           CASE WHEN s.done THEN s.mwx ELSE c.mwx END AS mwx,
           CASE WHEN s.done THEN s.vwx ELSE c.vwx END AS vwx
    FROM s9 s LEFT JOIN c10 c ON c.product_name = s.product_name
), fit AS (
    SELECT s.product_name, CAST(e.n AS INTEGER) AS n_days, s.a AS slope, s.b AS intercept,
           sqrt(1.0 / (s.W * (s.vwx + 0.3))) AS slope_se,
           sqrt(1.0 / s.W + s.mwx * s.mwx * (1.0 / (s.W * (s.vwx + 0.3)))) AS intercept_se, s.done AS converged
    FROM s10 s JOIN eligible e ON e.product_name = s.product_name
)
SELECT * FROM fit
