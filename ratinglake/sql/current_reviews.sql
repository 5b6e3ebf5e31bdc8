-- The latest version of every review that has an id.
SELECT * FROM timed_review_records
WHERE review_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY review_id)
