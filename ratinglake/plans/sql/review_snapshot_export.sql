SELECT snapshot_label, r.* EXCLUDE (seq, arrived_at)
FROM review_records r JOIN export_times ON arrived_at <= taken_at
WHERE review_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY snapshot_label, review_id)
