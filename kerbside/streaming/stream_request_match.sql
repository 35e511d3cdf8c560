-- Requests and acceptances of one ride at most ten minutes apart.
SELECT DISTINCT ride_id, r.event_time AS requested_at, a.event_time AS accepted_at,
       r.passenger_id, a.driver_id,
       (epoch_us(a.event_time) - epoch_us(r.event_time)) / 1e6 AS response_seconds
FROM ride_events r JOIN ride_events a USING (ride_id)
WHERE r.status = 'requested' AND a.status = 'accepted' AND response_seconds BETWEEN 0 AND 600
