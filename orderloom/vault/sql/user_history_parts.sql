WITH history AS (
    SELECT h.user_id,
        row_number() OVER (
            PARTITION BY h.user_id ORDER BY d.load_date DESC, d.seq DESC, s.seq DESC
        ) AS position,
        {'name': s.name, 'city': s.city, 'final_price': d.final_price, 'load_date': d.load_date}
            AS entry
    FROM hub_users h
    JOIN link_orders USING (user_hash_key)
    JOIN sat_order_details d USING (order_hash_key)
    JOIN sat_users s USING (user_hash_key)
    WHERE h.user_id IN (SELECT user_id FROM history_requests)
), cut AS (
    SELECT user_id, (position - 1) // 1000 + 1 AS part, list(entry ORDER BY position) AS history
    FROM history
    GROUP BY ALL
)
SELECT request_id, user_id, coalesce(part, 1) AS part,
    count(*) OVER (PARTITION BY request_id) AS parts, coalesce(history, []) AS history
FROM history_requests LEFT JOIN cut USING (user_id)
