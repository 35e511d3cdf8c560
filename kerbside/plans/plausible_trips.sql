-- Trips of more than no time and at most six hours.
WITH firsts AS ($first_events)
SELECT ride_id, c.driver_id, s.event_time AS started_at, c.event_time AS completed_at, s.km
FROM firsts s JOIN firsts c USING (ride_id)
WHERE s.status = 'in_progress' AND c.status = 'completed'
  AND epoch_us(c.event_time) - epoch_us(s.event_time) BETWEEN 1 AND 21600000000
