WITH firsts AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
)
SELECT timezone('UTC', load_date)::DATE AS order_date, count(*) AS order_count,
    coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue,
    sum(price)::DOUBLE / nullif(count(price), 0) AS average_check
FROM firsts
GROUP BY 1
