-- Depth, path from the root and leaf flag of every category node.
WITH RECURSIVE nodes AS (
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
)
SELECT n.category_id, n.code, n.parent_code, w.depth, w.path,
       n.code IS NULL OR n.code NOT IN (SELECT parent_code FROM nodes WHERE parent_code IS NOT NULL) AS is_leaf
FROM nodes n LEFT JOIN walk w ON n.category_id = w.category_id
