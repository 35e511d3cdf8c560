-- Each ride's latest event.
SELECT ride_id, status, driver_id, fare, event_time AS updated_at,
       min(event_time) OVER ride AS first_seen,
       bool_or(status IN ('completed', 'cancelled')) OVER ride AS finished
FROM ride_events
WINDOW ride AS (PARTITION BY ride_id)
QUALIFY row_number() OVER (ride ORDER BY event_time DESC) = 1
