SELECT snapshot_label, business_id, name, city, state,
    try_cast(latitude::VARCHAR AS DECIMAL(10, 7)) AS latitude,
    try_cast(longitude::VARCHAR AS DECIMAL(10, 7)) AS longitude,
    try_cast(stars::VARCHAR AS DECIMAL(2, 1)) AS stars,
    review_count, is_open, string_split(categories, ', ')[1] AS category
FROM business_records b JOIN export_times ON arrived_at <= taken_at
WHERE business_id IS NOT NULL AND NOT isnan(b.latitude) AND categories IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY snapshot_label, business_id)
