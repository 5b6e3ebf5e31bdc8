-- The distinct, non-empty categories of each current business.
SELECT DISTINCT business_id, category
FROM current_businesses, unnest(string_split(categories, ', ')) AS pieces(category)
WHERE category <> ''
