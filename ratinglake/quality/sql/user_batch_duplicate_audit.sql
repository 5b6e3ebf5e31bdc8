WITH sent AS (
    SELECT batch_id, record_id FROM topic_messages WHERE topic = 'users'
), batches AS (
    SELECT batch_id, count(*) AS n_rows, count(DISTINCT [record_id]) AS n_keys, n_rows > n_keys AS has_duplicates
    FROM sent GROUP BY batch_id
), saved AS (
    SELECT record_id FROM sent JOIN batches USING (batch_id) WHERE NOT has_duplicates
), lost AS (
    SELECT batch_id, count(DISTINCT record_id) AS users FROM sent ANTI JOIN saved USING (record_id) GROUP BY batch_id
)
SELECT batches.*, coalesce(users, 0) AS users_lost FROM batches LEFT JOIN lost USING (batch_id)
