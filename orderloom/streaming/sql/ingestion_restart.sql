WITH firsts AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id, seq) = 1
), entered AS (
    SELECT * FROM firsts f
    WHERE load_date > greatest(
        (SELECT max(load_date) FROM firsts earlier WHERE earlier.batch_id < f.batch_id),
        TIMESTAMPTZ '1970-01-01 00:00:00+00'
    )
), arrivals AS (
    SELECT batch_id,
        row_number() OVER (PARTITION BY user_id ORDER BY batch_id) = 1 AS is_new_user,
        row_number() OVER (PARTITION BY product_id ORDER BY batch_id) = 1 AS is_new_product,
        row_number() OVER (PARTITION BY order_id ORDER BY batch_id) = 1 AS is_new_order
    FROM staging_orders
)
SELECT batch_id,
    count(*) FILTER (is_new_user) AS new_users,
    count(*) FILTER (is_new_product) AS new_products,
    count(*) FILTER (is_new_order) AS new_orders,
    count(*) AS new_versions,
    (SELECT count(*) FROM entered e WHERE e.batch_id = a.batch_id) AS mart_rows,
    (SELECT coalesce(sum(price), 0)::DECIMAL(22, 2) FROM entered e WHERE e.batch_id = a.batch_id)
        AS batch_revenue,
    (SELECT coalesce(sum(price), 0)::DECIMAL(22, 2) FROM entered e WHERE e.batch_id <= a.batch_id)
        AS total_revenue
FROM arrivals a
GROUP BY batch_id
