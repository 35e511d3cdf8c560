-- Each driver's ratings in order, with a sliding and a growing mean.
SELECT ride_id, event_time, driver_id, rating,
       row_number() OVER career AS rating_number,
       avg(rating) OVER (career ROWS 49 PRECEDING) AS rolling_rating,
       avg(rating) OVER career AS lifetime_rating
FROM ($distinct_events)
WHERE status = 'completed' AND driver_id IS NOT NULL AND rating BETWEEN 1 AND 5
WINDOW career AS (PARTITION BY driver_id ORDER BY event_time, ride_id)
