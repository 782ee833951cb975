WITH marks AS (
    SELECT batch_id,
        max(max(load_date)) OVER (
            ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 10 MINUTE AS closed_to
    FROM staging_orders
    GROUP BY batch_id
)
SELECT load_date + to_microseconds((120000000 - epoch_us(load_date) % 120000000) % 120000000)
        + to_minutes(later) AS run_at,
    coalesce(run_at <= closed_to, false) AS late,
    user_id, user_name, user_city, price::VARCHAR AS price, 'Product_' || product_id AS product_name
FROM staging_orders JOIN marks USING (batch_id), (VALUES (0), (2), (4)) steps (later)
WHERE load_date > run_at - INTERVAL 5 MINUTE
