SELECT seq, state, coalesce(state_name, state) AS name FROM business_records LEFT JOIN state_names USING (state)
