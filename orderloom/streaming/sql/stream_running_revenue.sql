SELECT count(*) AS row_count, coalesce(sum(price), 0)::DECIMAL(22, 2) AS total_revenue,
    max(created_at) AS last_created_at
FROM mart_orders
