-- The events without a full destination, and the one that their earliest donor supplies.
WITH broken AS (SELECT DISTINCT * FROM ride_events WHERE dest_lat IS NULL OR dest_lon IS NULL),
donors AS (
    SELECT * FROM ($parsed_payloads)
    WHERE is_valid AND dest_lat IS NOT NULL AND dest_lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id, event_time
                               ORDER BY msg_time, topic, msg_partition, msg_offset) = 1
)
SELECT ride_id, event_time,
       coalesce(donors.dest_lat, broken.dest_lat) AS dest_lat,
       coalesce(donors.dest_lon, broken.dest_lon) AS dest_lon,
       donors.topic IS NOT NULL AS repaired
FROM broken LEFT JOIN donors USING (ride_id, event_time)
