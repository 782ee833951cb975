WITH ticks AS (
    SELECT
        created_at + to_microseconds((120000000 - epoch_us(created_at) % 120000000) % 120000000)
            AS tick,
        count(*) AS row_count, coalesce(sum(price), 0)::DECIMAL(22, 2) AS tick_revenue
    FROM mart_orders
    GROUP BY 1
)
SELECT *,
    (sum(tick_revenue) OVER (PARTITION BY timezone('UTC', tick)::DATE ORDER BY tick))
        ::DECIMAL(22, 2) AS day_revenue,
    (sum(tick_revenue) OVER (ORDER BY tick))::DECIMAL(22, 2) AS total_revenue
FROM ticks
