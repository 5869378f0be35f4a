-- Each run's recommendation against the product's previous recorded run.
WITH per_run AS (
    SELECT product_id, date, CAST(price AS DOUBLE) AS price FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, date ORDER BY pph_id DESC) AS k
        FROM price_prediction_history WHERE product_id IS NOT NULL AND date IS NOT NULL
    ) WHERE k = 1
), prev AS (
    SELECT *, lag(date) OVER (PARTITION BY product_id ORDER BY date) AS prev_date,
           lag(price) OVER (PARTITION BY product_id ORDER BY date) AS prev_price
    FROM per_run
)
SELECT product_id, date, price, prev_date, prev_price,
       CASE WHEN prev_price IS NULL OR prev_price = 0 THEN NULL ELSE price / prev_price - 1 END AS change
FROM prev
