-- Line ids stored more than once: copies, versions, load times, changed values.
SELECT ph_id, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       (count(DISTINCT date) > 1 OR (count(date) > 0 AND count(date) < count(*))
        OR count(DISTINCT price) > 1 OR (count(price) > 0 AND count(price) < count(*))
        OR count(DISTINCT sales_qty_base) > 1 OR (count(sales_qty_base) > 0 AND count(sales_qty_base) < count(*))
        OR count(DISTINCT sales_qty) > 1 OR (count(sales_qty) > 0 AND count(sales_qty) < count(*))
        OR count(DISTINCT store_location_id) > 1 OR (count(store_location_id) > 0 AND count(store_location_id) < count(*))
        OR count(DISTINCT product_id) > 1 OR (count(product_id) > 0 AND count(product_id) < count(*))
        OR count(DISTINCT store_location_geo_clust) > 1 OR (count(store_location_geo_clust) > 0 AND count(store_location_geo_clust) < count(*))
        OR count(DISTINCT product_cluster_id) > 1 OR (count(product_cluster_id) > 0 AND count(product_cluster_id) < count(*))) AS changed
FROM price_history GROUP BY ph_id HAVING count(*) > 1
