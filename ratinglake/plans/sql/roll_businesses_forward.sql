SELECT * EXCLUDE (seq, arrived_at) FROM current_businesses
