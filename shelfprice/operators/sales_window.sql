-- Current lines of the 35-day window 57 weeks before 2023-06-01: [2022-03-24, 2022-04-28).
WITH latest AS (
    SELECT ph_id, max(loaded_at) AS loaded_at FROM price_history GROUP BY ph_id
), cur AS (
    SELECT DISTINCT p.*
    FROM price_history p JOIN latest l ON p.ph_id = l.ph_id AND p.loaded_at = l.loaded_at
)
SELECT * FROM cur WHERE date >= DATE '2022-03-24' AND date < DATE '2022-04-28'
