SELECT count(*) AS n_rows, count(DISTINCT [user_id]) AS n_keys, n_rows > n_keys AS has_duplicates FROM user_records
