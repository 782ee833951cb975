WITH groups AS (
    SELECT timezone('UTC', load_date)::DATE AS order_date,
        coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown') AS status,
        count(*) AS order_count, coalesce(sum(final_price), 0)::DECIMAL(22, 2) AS revenue
    FROM sat_order_details
    GROUP BY 1, 2
)
SELECT *,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY order_date), 0)::DOUBLE
        AS revenue_share
FROM groups
