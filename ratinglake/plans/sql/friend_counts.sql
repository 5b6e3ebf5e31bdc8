SELECT seq, user_id,
    coalesce(len([p FOR p IN pieces IF trim(p, ' ') NOT IN ('', 'None')]), 0)::INT AS friends_count,
    coalesce(len(pieces), -1)::INT AS raw_count
FROM (SELECT seq, user_id, string_split(friends, ',') AS pieces FROM user_records)
