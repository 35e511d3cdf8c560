-- The rated drivers, best first.
SELECT driver_id, count(*) AS rating_count, avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ($completed_rides) JOIN ($driver_summary) USING (driver_id)
WHERE rating IS NOT NULL
GROUP BY driver_id, avg_rating
ORDER BY avg_rating DESC, driver_id
