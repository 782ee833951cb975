WITH bought AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (
        SELECT DISTINCT user_id, product_id FROM mart_orders
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL
    )
)
SELECT a.product_id,
    (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INTEGER
        AS position,
    b.product_id AS other_product_id, count(*) AS shared_users,
    count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
QUALIFY position <= 5
