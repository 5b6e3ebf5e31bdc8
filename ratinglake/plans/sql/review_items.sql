WITH attributes AS (
    SELECT review_id AS id,
        CASE WHEN COLUMNS('_id$|^date$') IS NULL THEN json_object('NULL', true)
            ELSE json_object('S', COLUMNS('_id$|^date$')) END,
        CASE WHEN COLUMNS('stars|useful|funny|cool') IS NULL THEN json_object('NULL', true)
            ELSE json_object('N', COLUMNS('stars|useful|funny|cool')::VARCHAR) END
    FROM current_reviews
)
SELECT id AS review_id,
    to_json(struct_pack(a.review_id, user_id, business_id, stars, date, useful, funny, cool))::VARCHAR AS item
FROM attributes a
