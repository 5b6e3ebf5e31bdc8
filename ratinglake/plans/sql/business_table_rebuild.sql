SELECT business_id, name, city, coalesce(state_name, state) AS state,
    try_cast(latitude::VARCHAR AS DECIMAL(10, 7)) AS latitude,
    try_cast(longitude::VARCHAR AS DECIMAL(10, 7)) AS longitude,
    try_cast(stars::VARCHAR AS DECIMAL(2, 1)) AS stars,
    review_count, is_open, string_split(categories, ', ')[1] AS category, categories,
    coalesce(len(string_split(categories, ', ')), 0)::INT AS category_count
FROM business_records b LEFT JOIN state_names USING (state)
WHERE business_id IS NOT NULL AND NOT isnan(b.latitude)
QUALIFY seq = max(seq) OVER (PARTITION BY business_id)
