SELECT user_id, count(*) AS order_count, coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue,
    sum(price)::DOUBLE / nullif(count(price), 0) AS average_check,
    count(DISTINCT product_id) AS product_count,
    min(created_at) AS first_order_at, max(created_at) AS last_order_at,
    rank() OVER (ORDER BY coalesce(sum(price), 0) DESC) AS revenue_rank
FROM mart_orders
WHERE user_id IS NOT NULL
GROUP BY user_id
