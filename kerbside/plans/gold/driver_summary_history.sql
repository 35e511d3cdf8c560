-- Each driver's totals through every day on which they were paid.
WITH paid AS ($paid_events),
versions AS (SELECT DISTINCT driver_id, event_date AS valid_from FROM paid)
SELECT driver_id, valid_from,
       min(event_date) FILTER (event_date > valid_from) AS valid_to,
       count(*) FILTER (event_date <= valid_from) AS ride_count,
       sum(fare) FILTER (event_date <= valid_from) AS revenue,
       avg(rating) FILTER (event_date <= valid_from AND isfinite(rating)) AS avg_rating
FROM versions JOIN paid USING (driver_id)
GROUP BY driver_id, valid_from
