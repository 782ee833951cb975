SELECT product_id, md5(product_id::VARCHAR) AS product_hash_key,
    (
        SELECT o.product_name FROM staging_orders o
        WHERE o.product_id = s.product_id AND o.product_name IS NOT NULL
        GROUP BY o.product_name ORDER BY count(*) DESC, o.product_name LIMIT 1
    ) AS product_name,
    (
        SELECT o.product_category FROM staging_orders o
        WHERE o.product_id = s.product_id AND o.product_category IS NOT NULL
        GROUP BY o.product_category ORDER BY count(*) DESC, o.product_category LIMIT 1
    ) AS product_category,
    count(DISTINCT s.product_name) AS name_variants,
    count(*) AS row_count
FROM staging_orders s
WHERE product_id IS NOT NULL
GROUP BY product_id
