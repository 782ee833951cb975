WITH due AS (
    SELECT batch_id, count(*) AS loaded_rows, row_number() OVER (ORDER BY batch_id) AS number,
        max(load_date) + to_microseconds(
            (120000000 - epoch_us(max(load_date)) % 120000000) % 120000000
        ) AS due_at
    FROM staging_orders
    GROUP BY batch_id
), loads AS (
    -- A delivery waits for each earlier one, and then for one tick for every delivery in between.
    SELECT batch_id, loaded_rows,
        max(due_at - to_minutes(2 * number)) OVER (ORDER BY number) + to_minutes(2 * number)
            AS loaded_at
    FROM due
), loaded AS (
    FROM staging_orders JOIN loads USING (batch_id)
), firsts AS (
    FROM loaded QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id, seq) = 1
), ticks AS (
    SELECT DISTINCT loaded_at + to_minutes(later) AS run_at
    FROM loads, (VALUES (0), (2), (4)) steps (later)
)
SELECT run_at,
    coalesce((SELECT loaded_rows FROM loads WHERE loads.loaded_at = run_at), 0) AS loaded_rows,
    count(*) AS line_count, coalesce(sum(o.price), 0)::DECIMAL(38, 2) AS price_sum
FROM ticks
JOIN firsts o ON o.loaded_at <= run_at AND o.load_date > run_at - INTERVAL 5 MINUTE
JOIN loaded v ON v.loaded_at <= run_at AND v.user_id IS NOT DISTINCT FROM o.user_id
GROUP BY run_at
