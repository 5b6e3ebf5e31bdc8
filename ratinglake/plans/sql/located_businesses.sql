SELECT seq, business_id, latitude FROM business_records WHERE NOT isnan(latitude)
