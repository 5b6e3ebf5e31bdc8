SELECT business_id, seq, name FROM business_records QUALIFY seq = max(seq) OVER (PARTITION BY business_id)
