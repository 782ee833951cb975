SELECT
    CASE grouping(week_start, user_city, product_id)
        WHEN 7 THEN 'total' WHEN 3 THEN 'week' WHEN 1 THEN 'city' ELSE 'product'
    END AS level,
    week_start, user_city, product_id, count(*) AS order_count,
    count(DISTINCT user_id) AS buyer_count, coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
FROM (
    SELECT *, date_trunc('week', timezone('UTC', created_at))::DATE AS week_start FROM mart_orders
)
GROUP BY ROLLUP (week_start, user_city, product_id)
HAVING count(*) > 0
