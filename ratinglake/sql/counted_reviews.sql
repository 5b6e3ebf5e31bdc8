-- The current reviews with 1 to 5 stars and a real time of writing.
SELECT * FROM rated_reviews WHERE review_ts IS NOT NULL
