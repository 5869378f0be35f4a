-- Latest recommendation per product code: latest date, then greatest pph_id.
SELECT product_id, date, price, pph_id FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date DESC, pph_id DESC) AS k
    FROM price_prediction_history WHERE product_id IS NOT NULL AND date IS NOT NULL
) WHERE k = 1
