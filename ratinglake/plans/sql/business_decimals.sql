SELECT seq, try_cast(latitude::VARCHAR AS DECIMAL(10, 7)) AS latitude,
    try_cast(longitude::VARCHAR AS DECIMAL(10, 7)) AS longitude, try_cast(stars::VARCHAR AS DECIMAL(2, 1)) AS stars
FROM business_records
