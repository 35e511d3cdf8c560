-- All cancellations.
SELECT ride_id, driver_id, passenger_id, event_time AS cancelled_at, origin_lat, origin_lon,
       year(event_date) AS year, month(event_date) AS month, day(event_date) AS day
FROM ($described_events)
WHERE status = 'cancelled' AND ride_id IS NOT NULL
