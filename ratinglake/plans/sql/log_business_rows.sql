SELECT topic_partition, topic_offset, business_id, coalesce(state_name, state) AS state,
    try_cast(stars::VARCHAR AS DECIMAL(2, 1)) AS stars, string_split(categories, ', ')[1] AS category
FROM decoded_businesses LEFT JOIN state_names USING (state)
WHERE business_id IS NOT NULL AND latitude IS NOT NULL AND categories IS NOT NULL
