-- Current lines, volume and revenue rolled up to every node with a path.
WITH RECURSIVE latest AS (
    SELECT ph_id, max(loaded_at) AS loaded_at FROM price_history GROUP BY ph_id
), cur AS (
    SELECT DISTINCT p.*
    FROM price_history p JOIN latest l ON p.ph_id = l.ph_id AND p.loaded_at = l.loaded_at
), kp AS (
    SELECT product_id, trim(product_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS product_name,
           category_id
    FROM product
), nodes AS (
    SELECT category_id, parent AS code, CASE WHEN child IS NULL OR child = 'NULL' THEN NULL ELSE child END AS parent_code
    FROM category
), owners AS (
    SELECT code, min(category_id) AS target FROM nodes WHERE code IS NOT NULL GROUP BY code
), walk AS (
    SELECT category_id, 0 AS depth, code AS path, [category_id] AS ids FROM nodes WHERE parent_code IS NULL
    UNION ALL
    SELECT n.category_id, w.depth + 1, w.path || '/' || n.code, list_append(w.ids, n.category_id)
    FROM walk w JOIN owners o ON o.target = w.category_id
    JOIN nodes n ON n.parent_code = o.code
    WHERE w.depth < (SELECT count(*) FROM nodes)
), per_cat AS (
    SELECT p.category_id, count(*) AS n_lines,
           sum(CAST(c.sales_qty_base AS DECIMAL(9, 3)) * CAST(c.sales_qty AS DECIMAL(10, 0))) AS vol,
           sum(CAST(c.sales_qty_base AS DECIMAL(9, 3)) * CAST(c.sales_qty AS DECIMAL(10, 0))
               * CAST(c.price AS DECIMAL(18, 2))) AS rev
    FROM cur c JOIN product p ON c.product_id = p.product_id
    WHERE p.category_id IS NOT NULL
    GROUP BY p.category_id
), up AS (
    SELECT u.anc AS category_id, sum(pc.n_lines) AS n_lines, sum(pc.vol) AS vol, sum(pc.rev) AS rev
    FROM per_cat pc JOIN (SELECT category_id, unnest(ids) AS anc FROM walk) u ON u.category_id = pc.category_id
    GROUP BY u.anc
)
SELECT w.category_id, w.depth, coalesce(up.n_lines, 0) AS n_lines,
       coalesce(CAST(up.vol AS DOUBLE), 0.0) AS sales_amount, coalesce(CAST(up.rev AS DOUBLE), 0.0) AS revenue
FROM walk w LEFT JOIN up ON up.category_id = w.category_id
