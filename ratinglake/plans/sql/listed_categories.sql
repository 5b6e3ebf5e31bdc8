SELECT seq, business_id, (generate_subscripts(pieces, 1) - 1)::INT AS list_position, unnest(pieces) AS category
FROM (SELECT seq, business_id, string_split(categories, ', ') AS pieces FROM business_records)
