WITH located AS (
    SELECT business_id, stars, radians(latitude) AS lat, radians(longitude) AS lon,
        [piece FOR piece IN string_split(categories, ', ') IF piece <> ''] AS offered
    FROM current_businesses WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND NOT isnan(latitude + longitude)
), pairs AS (
    SELECT a.business_id, b.stars, 2 * 6371000 * asin(sqrt(
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
    )) AS metres
    FROM located a JOIN located b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE a.business_id <> b.business_id AND metres <= 500 AND list_has_any(a.offered, b.offered)
)
SELECT business_id, count(metres) AS competitors, min(metres) AS nearest_metres,
    avg(pairs.stars) FILTER (pairs.stars BETWEEN 1 AND 5) AS competitor_stars
FROM located LEFT JOIN pairs USING (business_id) GROUP BY business_id
