WITH firsts AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
), counted AS (
    SELECT 'mart' AS layer, price, created_at FROM mart_orders
    UNION ALL
    SELECT 'vault', final_price, load_date FROM sat_order_details
    WHERE load_date > (
        SELECT coalesce(max(created_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') FROM mart_orders
    )
    UNION ALL
    SELECT 'staging', price, load_date FROM firsts
    WHERE md5(coalesce(order_id::VARCHAR, 'None')) NOT IN (
        SELECT order_hash_key FROM sat_order_details
    )
)
SELECT layers.layer, count(created_at) AS order_count,
    coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue, max(created_at) AS newest_at
FROM (VALUES ('mart'), ('vault'), ('staging'), ('total')) layers (layer)
LEFT JOIN counted ON layers.layer IN (counted.layer, 'total')
GROUP BY layers.layer
