-- The latest version of every user that has an id.
SELECT * FROM user_records
WHERE user_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
