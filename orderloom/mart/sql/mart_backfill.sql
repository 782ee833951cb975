WITH firsts AS (
    SELECT * FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
), synced AS (
    SELECT *,
        load_date + to_microseconds((120000000 - epoch_us(load_date) % 120000000) % 120000000)
            AS synced_at
    FROM firsts
), versions AS (
    SELECT *, coalesce(user_id::VARCHAR, 'None') AS who FROM staging_orders
    QUALIFY row_number() OVER (PARTITION BY user_id, load_date ORDER BY seq DESC) = 1
)
SELECT o.order_id, o.user_id, v.user_name, v.user_city, o.product_id, o.price,
    o.load_date AS created_at, o.synced_at
FROM synced o
ASOF JOIN versions v
    ON v.who = coalesce(o.user_id::VARCHAR, 'None') AND o.synced_at >= v.load_date
