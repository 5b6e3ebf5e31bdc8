-- The latest version of every business that has an id.
SELECT * FROM business_records
WHERE business_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY business_id)
