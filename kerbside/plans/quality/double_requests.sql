-- Each request against every earlier one of its passenger.
WITH requests AS (SELECT * FROM ($first_requests) WHERE from_city)
SELECT a.ride_id, passenger_id, a.event_time AS requested_at, count(*) AS match_count,
       first(b.ride_id ORDER BY b.event_time, b.ride_id) AS original_ride_id
FROM requests a JOIN requests b USING (passenger_id)
WHERE (b.event_time, b.ride_id) < (a.event_time, a.ride_id)
  AND epoch_us(a.event_time) - epoch_us(b.event_time) <= 60000000
  AND 2 * 6371000 * asin(sqrt(
          sin(radians(b.origin_lat - a.origin_lat) / 2) ^ 2
          + cos(radians(a.origin_lat)) * cos(radians(b.origin_lat))
            * sin(radians(b.origin_lon - a.origin_lon) / 2) ^ 2)) <= 200
GROUP BY ALL
