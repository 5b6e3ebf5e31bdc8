SELECT review_id, r.business_id, r.stars, review_ts, b.seq AS business_seq, name AS business_name,
    if(isnan(b.stars), NULL, b.stars) AS business_stars, is_open AS was_open
FROM current_reviews r
LEFT JOIN business_records b ON b.business_id = r.business_id AND timezone('UTC', b.arrived_at) <= review_ts
WHERE review_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY b.arrived_at DESC, b.seq DESC) = 1
