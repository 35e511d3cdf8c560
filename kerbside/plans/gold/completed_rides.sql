-- Completions with a driver and a fare.
SELECT ride_id, driver_id, passenger_id, event_time AS completed_at, fare, rating,
       origin_lat, origin_lon, dest_lat, dest_lon,
       year(event_date) AS year, month(event_date) AS month, day(event_date) AS day
FROM ($described_events)
WHERE status = 'completed' AND ride_id IS NOT NULL AND driver_id IS NOT NULL AND fare IS NOT NULL
