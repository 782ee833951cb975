WITH taken AS (
    SELECT final_price,
        load_date + to_microseconds((120000000 - epoch_us(load_date) % 120000000) % 120000000)
            + to_minutes(later) AS run_at
    FROM sat_order_details, (VALUES (0), (2), (4), (6)) steps (later)
    WHERE load_date > run_at - INTERVAL 5 MINUTE
)
SELECT run_at, 'backup_' || strftime(timezone('UTC', run_at), '%H%M%S') AS run_label,
    count(*) AS order_count, coalesce(sum(final_price), 0)::DECIMAL(22, 2) AS revenue
FROM taken
GROUP BY run_at
