WITH snapshots AS (
    SELECT DISTINCT
        timezone('UTC', (date_trunc('week', timezone('UTC', load_date))::DATE + 7)::TIMESTAMP)
            AS snapshot_at
    FROM sat_users
)
SELECT snapshot_at, user_hash_key, seq AS version_seq, load_date AS version_load_date, city
FROM snapshots JOIN sat_users ON load_date < snapshot_at
WHERE user_hash_key IN (SELECT user_hash_key FROM hub_users)
QUALIFY row_number() OVER (
    PARTITION BY snapshot_at, user_hash_key ORDER BY load_date DESC, seq DESC
) = 1
