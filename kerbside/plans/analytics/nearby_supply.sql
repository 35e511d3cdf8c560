-- Each request against every drop-off of the five minutes before.
WITH recent AS (
    SELECT r.ride_id, r.event_time AS requested_at, d.driver_id,
           2 * 6371000 * asin(sqrt(
               sin(radians(d.dest_lat - r.origin_lat) / 2) ^ 2
               + cos(radians(r.origin_lat)) * cos(radians(d.dest_lat))
                 * sin(radians(d.dest_lon - r.origin_lon) / 2) ^ 2)) AS metres
    FROM (SELECT * FROM ($first_requests) WHERE from_city) r
    LEFT JOIN (SELECT * FROM ($described_events)
               WHERE status = 'completed' AND driver_id IS NOT NULL AND to_city) d
           ON epoch_us(d.event_time) BETWEEN epoch_us(r.event_time) - 300000000
                                         AND epoch_us(r.event_time)
          AND d.ride_id <> r.ride_id
)
SELECT ride_id, requested_at,
       count(DISTINCT driver_id) FILTER (metres <= 500) AS driver_count,
       min(metres) FILTER (metres <= 500) AS nearest_metres
FROM recent
GROUP BY ALL
