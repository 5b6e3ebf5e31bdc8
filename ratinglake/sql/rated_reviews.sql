-- The current reviews with 1 to 5 stars.
SELECT * FROM current_reviews WHERE stars BETWEEN 1 AND 5
