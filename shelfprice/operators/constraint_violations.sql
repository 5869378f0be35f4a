-- Primary-key, foreign-key and text-length violations of the six tables.
SELECT 'price_history' AS table_name, 'primary_key' AS rule, CAST(ph_id AS VARCHAR) AS key, count(*) AS n
FROM price_history GROUP BY ph_id HAVING count(*) > 1
UNION ALL SELECT 'product', 'primary_key', CAST(product_id AS VARCHAR), count(*)
FROM product GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'category', 'primary_key', CAST(category_id AS VARCHAR), count(*)
FROM category GROUP BY category_id HAVING count(*) > 1
UNION ALL SELECT 'price_prediction_history', 'primary_key', CAST(pph_id AS VARCHAR), count(*)
FROM price_prediction_history GROUP BY pph_id HAVING count(*) > 1
UNION ALL SELECT 'dag_runs', 'primary_key', strftime(dt, '%Y-%m-%d') || '|' || dag_id, count(*)
FROM dag_runs GROUP BY dt, dag_id HAVING count(*) > 1
UNION ALL SELECT 'tutor', 'primary_key', CAST(tutor_id AS VARCHAR), count(*)
FROM tutor GROUP BY tutor_id HAVING count(*) > 1
UNION ALL SELECT 'price_history', 'foreign_key:product_id', CAST(product_id AS VARCHAR), count(*)
FROM price_history WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product)
GROUP BY product_id
UNION ALL SELECT 'price_prediction_history', 'foreign_key:product_id', CAST(product_id AS VARCHAR), count(*)
FROM price_prediction_history WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product)
GROUP BY product_id
UNION ALL SELECT 'product', 'foreign_key:category_id', CAST(category_id AS VARCHAR), count(*)
FROM product WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category)
GROUP BY category_id
UNION ALL SELECT 'product', 'length:product_name', CAST(product_id AS VARCHAR), count(*)
FROM product WHERE length(product_name) > 20 GROUP BY product_id
UNION ALL SELECT 'category', 'length:parent', CAST(category_id AS VARCHAR), count(*)
FROM category WHERE length(parent) > 10 GROUP BY category_id
UNION ALL SELECT 'category', 'length:child', CAST(category_id AS VARCHAR), count(*)
FROM category WHERE length(child) > 10 GROUP BY category_id
UNION ALL SELECT 'tutor', 'length:name', CAST(tutor_id AS VARCHAR), count(*)
FROM tutor WHERE length(name) > 20 GROUP BY tutor_id
UNION ALL SELECT 'tutor', 'length:speciality', CAST(tutor_id AS VARCHAR), count(*)
FROM tutor WHERE length(speciality) > 20 GROUP BY tutor_id
