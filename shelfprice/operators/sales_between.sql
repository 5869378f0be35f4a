-- Current lines dated in the closed range [2022-04-01, 2022-04-08].
WITH latest AS (
    SELECT ph_id, max(loaded_at) AS loaded_at FROM price_history GROUP BY ph_id
), cur AS (
    SELECT DISTINCT p.*
    FROM price_history p JOIN latest l ON p.ph_id = l.ph_id AND p.loaded_at = l.loaded_at
)
SELECT * FROM cur WHERE date BETWEEN DATE '2022-04-01' AND DATE '2022-04-08'
