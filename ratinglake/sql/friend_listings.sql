-- Who lists whom, among the current users.
SELECT DISTINCT user_id, trim(piece, ' ') AS friend_id
FROM current_users, unnest(string_split(friends, ',')) AS pieces(piece)
WHERE trim(piece, ' ') <> user_id AND trim(piece, ' ') IN (SELECT user_id FROM current_users)
