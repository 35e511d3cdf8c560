-- The top-level keys of the messages, by JSON type.
WITH entries AS (
    SELECT msg_time, payload, unnest(json_keys(if(is_object, payload, '{}'))) AS json_key
    FROM ($parsed_messages)
)
SELECT json_key,
       CASE json_type(payload, '/' || replace(replace(json_key, '~', '~0'), '/', '~1'))
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'NULL' THEN 'null'
           WHEN 'ARRAY' THEN 'array'
           WHEN 'OBJECT' THEN 'object'
           ELSE 'number'
       END AS json_type,
       count(*) AS message_count, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       json_key IN ('ride_id', 'status', 'timestamp', 'driver_id', 'passenger_id',
                    'origin_lat', 'origin_lon', 'dest_lat', 'dest_lon',
                    'destination_lat', 'destination_lon', 'fare', 'rating') AS known
FROM entries
GROUP BY ALL
