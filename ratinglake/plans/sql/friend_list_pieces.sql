SELECT seq, (generate_subscripts(pieces, 1) - 1)::INT AS list_position, unnest(pieces) AS piece
FROM (SELECT seq, string_split(friends, ',') AS pieces FROM user_records)
