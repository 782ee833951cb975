WITH tiered AS (
    SELECT user_city, price,
        (CASE WHEN regexp_matches(user_city, '^[A-H]') THEN 500 ELSE 10 END)::DECIMAL(12, 2)
            AS tier_low,
        (CASE WHEN regexp_matches(user_city, '^[A-H]') THEN 2000 ELSE 300 END)::DECIMAL(12, 2)
            AS tier_high
    FROM staging_orders
)
SELECT user_city, tier_low, tier_high,
    count(*) FILTER (price < tier_low) AS below_count,
    count(*) FILTER (price BETWEEN tier_low AND tier_high) AS within_count,
    count(*) FILTER (price > tier_high) AS above_count,
    count(*) FILTER (price IS NULL) AS unpriced_count
FROM tiered
GROUP BY user_city, tier_low, tier_high
