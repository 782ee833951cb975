WITH due AS (
    SELECT left(order_hash_key, 8) AS order_ref, d.load_date AS created_at, count(*) AS n,
        sum(final_price) AS amount
    FROM link_orders JOIN sat_order_details d USING (order_hash_key)
    WHERE d.load_date <= (SELECT max(created_at) FROM mart_orders)
    GROUP BY 1, 2
), held AS (
    SELECT order_ref, created_at, count(*) AS n, sum(price) AS amount
    FROM mart_orders
    GROUP BY 1, 2
)
SELECT timezone('UTC', created_at)::DATE AS order_date,
    coalesce(sum(due.n), 0)::BIGINT AS vault_orders,
    coalesce(sum(held.n), 0)::BIGINT AS mart_rows,
    sum(greatest(coalesce(due.n, 0) - coalesce(held.n, 0), 0))::BIGINT AS missing_rows,
    sum(greatest(coalesce(held.n, 0) - coalesce(due.n, 0), 0))::BIGINT AS surplus_rows,
    coalesce(sum(due.amount), 0)::DECIMAL(22, 2) AS vault_revenue,
    coalesce(sum(held.amount), 0)::DECIMAL(22, 2) AS mart_revenue
FROM due FULL JOIN held USING (order_ref, created_at)
GROUP BY 1
