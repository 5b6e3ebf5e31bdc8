SELECT seq AS topic_offset, * EXCLUDE (seq, arrived_at) FROM review_records
