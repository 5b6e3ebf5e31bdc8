SELECT business_id, name, city, coalesce(state_name, state) AS state,
    try_cast(latitude::VARCHAR AS DECIMAL(10, 7)) AS latitude,
    try_cast(longitude::VARCHAR AS DECIMAL(10, 7)) AS longitude,
    try_cast(stars::VARCHAR AS DECIMAL(2, 1)) AS stars,
    review_count, is_open, string_split(categories, ', ')[1] AS category
FROM decoded_businesses b LEFT JOIN state_names USING (state)
WHERE business_id IS NOT NULL AND b.latitude IS NOT NULL AND categories IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY business_id ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC
) = 1
