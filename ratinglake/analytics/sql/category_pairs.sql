WITH sized AS (SELECT *, count(*) OVER (PARTITION BY category) AS size FROM business_categories)
SELECT a.category, b.category AS other_category, count(*) AS businesses, businesses / a.size AS confidence,
    confidence * (SELECT count(DISTINCT business_id) FROM sized) / b.size AS lift
FROM sized a JOIN sized b ON a.business_id = b.business_id AND a.category <> b.category
GROUP BY a.category, a.size, b.category, b.size HAVING businesses >= 2
