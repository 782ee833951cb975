WITH firsts AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
)
SELECT s.seq, s.order_id, f.seq AS first_seq,
    CASE
        WHEN s.user_id IS DISTINCT FROM f.user_id
            OR s.product_id IS DISTINCT FROM f.product_id
            OR s.price IS DISTINCT FROM f.price THEN 'conflict'
        WHEN s.status IS DISTINCT FROM f.status THEN 'status_change'
        ELSE 'resent'
    END AS kind,
    s.price
FROM staging_orders s JOIN firsts f ON s.order_id IS NOT DISTINCT FROM f.order_id
WHERE s.seq <> f.seq
