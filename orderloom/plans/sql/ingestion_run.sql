WITH keyed AS (
    SELECT *,
        md5(coalesce(user_id::VARCHAR, 'None')) AS user_hash_key,
        md5(coalesce(product_id::VARCHAR, 'None')) AS product_hash_key,
        md5(coalesce(order_id::VARCHAR, 'None')) AS order_hash_key
    FROM staging_orders
), firsts AS (
    SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
), new_users AS (
    SELECT DISTINCT user_hash_key FROM keyed ANTI JOIN hub_users USING (user_hash_key)
), new_products AS (
    SELECT DISTINCT product_hash_key FROM keyed ANTI JOIN hub_products USING (product_hash_key)
), new_links AS (
    SELECT * FROM firsts ANTI JOIN link_orders USING (order_hash_key)
), new_details AS (
    SELECT * FROM firsts ANTI JOIN sat_order_details USING (order_hash_key)
), new_versions AS (
    SELECT * FROM keyed ANTI JOIN sat_users USING (seq)
), links AS (
    SELECT order_hash_key, user_hash_key, product_hash_key FROM link_orders
    UNION ALL SELECT order_hash_key, user_hash_key, product_hash_key FROM new_links
), details AS (
    SELECT order_hash_key, final_price, load_date FROM sat_order_details
    UNION ALL SELECT order_hash_key, price, load_date FROM new_details
), versions AS (
    SELECT user_hash_key FROM sat_users UNION ALL SELECT user_hash_key FROM new_versions
), complete AS (
    SELECT * FROM links JOIN details USING (order_hash_key)
    WHERE user_hash_key IN (SELECT user_hash_key FROM hub_users UNION FROM new_users)
        AND product_hash_key IN (SELECT product_hash_key FROM hub_products UNION FROM new_products)
        AND user_hash_key IN (FROM versions)
)
SELECT 'hub_users' AS target, count(*) AS rows_added, NULL::DECIMAL(38, 2) AS amount_added
FROM new_users
UNION ALL SELECT 'hub_products', count(*), NULL FROM new_products
UNION ALL SELECT 'link_orders', count(*), NULL FROM new_links
UNION ALL SELECT 'sat_users', count(*), NULL FROM new_versions
UNION ALL SELECT 'sat_order_details', count(*), coalesce(sum(price), 0) FROM new_details
UNION ALL
SELECT 'mart_orders', count(*), coalesce(sum(final_price), 0) FROM complete
WHERE load_date > (
    SELECT coalesce(max(created_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') FROM mart_orders
)
UNION ALL
SELECT 'archive', count(*), coalesce(sum(final_price), 0)
FROM complete JOIN versions USING (user_hash_key)
WHERE load_date > (SELECT max(load_date) FROM details) - INTERVAL 5 MINUTE
