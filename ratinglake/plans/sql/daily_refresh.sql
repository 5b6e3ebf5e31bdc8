WITH versions AS (
    SELECT 'dim_business' AS warehouse_table, business_id AS id, seq, arrived_at, stars BETWEEN 1 AND 5 AS sound
    FROM business_records
    UNION ALL
    SELECT 'dim_user', user_id, seq, arrived_at, average_stars BETWEEN 1 AND 5 FROM user_records
    UNION ALL
    SELECT 'fact_review', review_id, seq, arrived_at,
        stars BETWEEN 1 AND 5
            AND strftime(try_cast(trim(date, ' ') AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = trim(date, ' ')
    FROM review_records
), runs AS (
    SELECT run_time, unnest(['dim_business', 'fact_review', 'dim_user']) AS warehouse_table
    FROM unnest(['2023-12-30', '2023-12-31', '2024-01-01']::TIMESTAMP[]) AS times(run_time)
), exported_rows AS (
    SELECT run_time, warehouse_table, arg_max(coalesce(sound, false), seq) AND trim(id, ' ') <> '' AS good
    FROM runs JOIN versions USING (warehouse_table)
    WHERE id IS NOT NULL AND timezone('UTC', arrived_at) <= run_time
    GROUP BY run_time, warehouse_table, id
)
SELECT strftime(run_time, '%Y-%m-%d-%H-%M-%S') AS snapshot_label, warehouse_table,
    count(good) AS exported, count(*) FILTER (NOT good) AS rejected, count(*) FILTER (good) AS loaded
FROM runs LEFT JOIN exported_rows USING (run_time, warehouse_table)
GROUP BY run_time, warehouse_table
