SELECT total::DOUBLE AS total_revenue,
    '$' || CASE WHEN total < 0 THEN '-' ELSE '' END
        || format('{:,}', trunc(abs(total))::HUGEINT) || right(total::VARCHAR, 3) AS revenue_text
FROM (SELECT coalesce(sum(price), 0)::DECIMAL(22, 2) AS total FROM mart_orders)
