-- The events that several messages carried.
SELECT ride_id, event_time, count(*) AS message_count,
       count(DISTINCT (status, driver_id, passenger_id, origin_lat, origin_lon,
                       dest_lat, dest_lon, fare, rating)) AS version_count,
       version_count > 1 AS conflicting,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (SELECT DISTINCT * FROM ($parsed_payloads) WHERE is_valid)
GROUP BY ride_id, event_time
HAVING count(*) > 1
