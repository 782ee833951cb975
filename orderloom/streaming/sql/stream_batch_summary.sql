WITH firsts AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id, seq) = 1
), entered AS (
    SELECT * FROM firsts f
    WHERE load_date > greatest(
        (SELECT max(load_date) FROM firsts earlier WHERE earlier.batch_id < f.batch_id),
        TIMESTAMPTZ '1970-01-01 00:00:00+00'
    )
)
SELECT batch_id, count(*) AS row_count, coalesce(sum(price), 0)::DECIMAL(22, 2) AS batch_revenue,
    '$' || CASE WHEN batch_revenue < 0 THEN '-' ELSE '' END
        || format('{:,}', trunc(abs(batch_revenue))::HUGEINT) || right(batch_revenue::VARCHAR, 3)
        AS revenue_text,
    'Mart sync succeeded: ' || row_count || ' orders added, worth ' || revenue_text AS message
FROM entered
GROUP BY batch_id
