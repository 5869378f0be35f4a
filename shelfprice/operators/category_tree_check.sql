-- Category nodes that break the tree's shape (none for a clean tree).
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
), leaves AS (
    SELECT n.category_id FROM nodes n
    WHERE n.code IS NULL OR n.code NOT IN (SELECT parent_code FROM nodes WHERE parent_code IS NOT NULL)
), problems AS (
    SELECT category_id, 'duplicate_code' AS problem FROM nodes
    WHERE code IN (SELECT code FROM nodes GROUP BY code HAVING count(*) > 1)
    UNION SELECT category_id, 'orphan' FROM nodes
    WHERE parent_code IS NOT NULL AND parent_code NOT IN (SELECT code FROM nodes WHERE code IS NOT NULL)
    UNION SELECT l.category_id, 'shallow_leaf' FROM leaves l JOIN walk w ON w.category_id = l.category_id
    WHERE w.depth <> 3
    UNION SELECT category_id, 'code_too_long' FROM nodes WHERE length(code) > 10
    UNION SELECT DISTINCT p.category_id, 'inner_node_products' FROM product p
    WHERE p.category_id IN (SELECT category_id FROM nodes) AND p.category_id NOT IN (SELECT category_id FROM leaves)
)
SELECT category_id, problem FROM problems
