-- Each first cancellation with the first of its passenger's requests in the next half hour.
SELECT c.ride_id, c.passenger_id, c.event_time AS cancelled_at,
       r.ride_id AS next_ride_id, r.event_time AS next_requested_at,
       EXISTS (FROM ride_events e WHERE e.ride_id = r.ride_id AND e.status = 'completed')
           AS recovered
FROM (SELECT * FROM ($first_events) WHERE status = 'cancelled') c
LEFT JOIN (SELECT * FROM ride_events WHERE status = 'requested') r
       ON r.passenger_id = c.passenger_id AND r.ride_id <> c.ride_id
      AND epoch_us(r.event_time) - epoch_us(c.event_time) BETWEEN 1 AND 1800000000
QUALIFY row_number() OVER (PARTITION BY c.ride_id ORDER BY r.event_time, r.ride_id) = 1
