WITH marked AS (
    SELECT *, (SELECT max(load_date) FROM staging_orders e WHERE e.batch_id < s.batch_id) AS mark
    FROM staging_orders s
)
SELECT batch_id, count(*) AS row_count, mark,
    count(*) FILTER (load_date <= mark) AS late_rows,
    coalesce(sum(price) FILTER (load_date <= mark), 0)::DECIMAL(22, 2) AS late_revenue,
    max(epoch_us(mark) - epoch_us(load_date)) FILTER (load_date <= mark) // 1000000
        AS max_delay_seconds
FROM marked
GROUP BY batch_id, mark
