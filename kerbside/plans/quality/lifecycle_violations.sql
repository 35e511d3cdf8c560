-- Each way in which a ride's ordered events break the life cycle.
WITH staged AS (
    SELECT *, CASE status WHEN 'requested' THEN 1 WHEN 'accepted' THEN 2 WHEN 'arrived' THEN 3
                          WHEN 'in_progress' THEN 4 WHEN 'completed' THEN 5 WHEN 'cancelled' THEN 5
              END AS stage,
           max(stage) OVER (PARTITION BY ride_id ORDER BY event_time) AS furthest
    FROM ($distinct_events)
)
SELECT * FROM (
    SELECT ride_id,
           unnest([
               CASE WHEN count(*) FILTER (stage = 1) = 0 THEN 'no_request' END,
               CASE WHEN count(stage) < count(*) THEN 'unknown_status' END,
               CASE WHEN bool_or(stage < furthest) THEN 'out_of_order' END,
               CASE WHEN count(*) FILTER (stage = 5) > 1 THEN 'several_endings' END,
               CASE WHEN count(DISTINCT driver_id) > 1 THEN 'several_drivers' END,
               CASE WHEN count(rating) FILTER (status <> 'completed') > 0 THEN 'stray_rating' END
           ]) AS violation,
           count(*) AS event_count
    FROM staged
    GROUP BY ride_id
)
WHERE violation IS NOT NULL
