-- The five prediction rows with the smallest pph_id.
SELECT pph_id, date, price, product_id FROM price_prediction_history ORDER BY pph_id LIMIT 5
