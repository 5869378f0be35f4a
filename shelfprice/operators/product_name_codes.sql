-- Each product's name, trimmed key, numeric code and over-length flag.
WITH k AS (
    SELECT product_id, product_name,
           trim(product_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t
    FROM product
)
SELECT product_id, product_name, CASE WHEN t = '' THEN NULL ELSE t END AS name_key,
       CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS name_code,
       length(product_name) > 20 AS too_long
FROM k
