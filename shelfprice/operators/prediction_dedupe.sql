-- Prediction rows equal in (date, product_id, price) kept once: the smallest pph_id.
SELECT pph_id, date, price, product_id FROM (
    SELECT *, row_number() OVER (PARTITION BY date, product_id, CASE WHEN price = 0 THEN 0.0 ELSE price END
                                 ORDER BY pph_id) AS k
    FROM price_prediction_history
) WHERE k = 1
