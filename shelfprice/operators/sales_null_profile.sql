-- Rows and nulls per column of the raw sales table.
SELECT column_name, n_rows, n_null FROM (
    SELECT count(*) AS n_rows,
           count(*) - count(ph_id) AS ph_id, count(*) - count(date) AS date, count(*) - count(price) AS price,
           count(*) - count(sales_qty_base) AS sales_qty_base, count(*) - count(sales_qty) AS sales_qty,
           count(*) - count(store_location_id) AS store_location_id, count(*) - count(product_id) AS product_id,
           count(*) - count(store_location_geo_clust) AS store_location_geo_clust,
           count(*) - count(product_cluster_id) AS product_cluster_id, count(*) - count(loaded_at) AS loaded_at
    FROM price_history
) UNPIVOT (n_null FOR column_name IN (ph_id, date, price, sales_qty_base, sales_qty, store_location_id,
                                       product_id, store_location_geo_clust, product_cluster_id, loaded_at))
