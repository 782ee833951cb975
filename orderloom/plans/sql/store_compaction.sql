WITH stored (target, loaded_at, price) AS (
    SELECT 'sat_order_details', load_date, coalesce(final_price, 0) FROM sat_order_details
    UNION ALL SELECT 'mart_orders', created_at, coalesce(price, 0) FROM mart_orders
    UNION ALL SELECT 'hub_users', load_date, NULL FROM hub_users
    UNION ALL SELECT 'hub_products', load_date, NULL FROM hub_products
    UNION ALL SELECT 'link_orders', load_date, NULL FROM link_orders
    UNION ALL SELECT 'sat_users', load_date, NULL FROM sat_users
)
SELECT target, timezone('UTC', loaded_at)::DATE AS day, count(*) AS row_count,
    min(loaded_at) AS first_at, max(loaded_at) AS last_at, sum(price)::DECIMAL(38, 2) AS amount
FROM stored
GROUP BY ALL
