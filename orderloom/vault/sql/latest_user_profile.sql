SELECT user_hash_key, h.user_id, s.name, s.city, s.load_date, s.seq,
    count(*) OVER (PARTITION BY user_hash_key) AS version_count
FROM sat_users s LEFT JOIN hub_users h USING (user_hash_key)
QUALIFY row_number() OVER (PARTITION BY user_hash_key ORDER BY s.load_date DESC, s.seq DESC) = 1
