WITH weeks AS (
    SELECT user_id, price, date_trunc('week', timezone('UTC', created_at))::DATE AS order_week,
        min(order_week) OVER (PARTITION BY user_id) AS cohort_week
    FROM mart_orders
    WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((order_week - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
    count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention,
    coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
