WITH quartiles AS (
    SELECT user_city,
        list(price ORDER BY price)[(count(*) + 3) // 4] AS lower_quartile,
        list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM mart_orders
    WHERE price IS NOT NULL
    GROUP BY user_city
)
SELECT order_ref, created_at, m.user_city, price, lower_quartile, upper_quartile
FROM mart_orders m JOIN quartiles q ON q.user_city IS NOT DISTINCT FROM m.user_city
WHERE price < lower_quartile - 3 * (upper_quartile - lower_quartile)
    OR price > upper_quartile + 3 * (upper_quartile - lower_quartile)
