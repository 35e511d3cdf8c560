-- Each ride's events folded into one row.
SELECT ride_id,
       min(event_time) FILTER (status = 'requested') AS requested_at,
       min(event_time) FILTER (status = 'accepted') AS accepted_at,
       min(event_time) FILTER (status = 'arrived') AS arrived_at,
       min(event_time) FILTER (status = 'in_progress') AS started_at,
       min(event_time) FILTER (status = 'completed') AS completed_at,
       min(event_time) FILTER (status = 'cancelled') AS cancelled_at,
       last(status ORDER BY event_time) AS last_status,
       last(driver_id ORDER BY event_time) FILTER (driver_id IS NOT NULL) AS driver_id,
       last(passenger_id ORDER BY event_time) FILTER (passenger_id IS NOT NULL) AS passenger_id,
       last(fare ORDER BY event_time) FILTER (fare IS NOT NULL) AS fare,
       count(DISTINCT event_time) AS event_count,
       (epoch_us(arrived_at) - epoch_us(requested_at)) / 1e6 AS wait_seconds,
       (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS trip_seconds
FROM ride_events
GROUP BY ride_id
