WITH keyed AS (
    SELECT user_city, price, count(*) OVER (PARTITION BY user_city) AS uses,
        nullif(
            nfc_normalize(lower(trim(regexp_replace(user_city, '[[:space:]]+', ' ', 'g'), ' '))), ''
        ) AS city_key
    FROM mart_orders
)
SELECT city_key,
    CASE WHEN city_key IS NOT NULL THEN first(user_city ORDER BY uses DESC, user_city) END
        AS display_city,
    count(DISTINCT user_city) AS spellings, count(*) AS order_count,
    sum(price)::DOUBLE / nullif(count(price), 0) AS average_check
FROM keyed
GROUP BY city_key
