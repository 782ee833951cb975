SELECT user_city,
    (row_number() OVER (
        PARTITION BY user_city ORDER BY coalesce(sum(price), 0) DESC, product_id
    ))::INTEGER AS position,
    product_id, count(*) AS order_count, coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
FROM mart_orders
WHERE product_id IS NOT NULL
GROUP BY user_city, product_id
QUALIFY position <= 3
