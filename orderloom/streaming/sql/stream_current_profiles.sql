SELECT user_id, user_name, user_city, load_date, seq,
    count(*) OVER (PARTITION BY user_id) AS version_count
FROM staging_orders
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_date DESC, seq DESC) = 1
