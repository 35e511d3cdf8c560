-- Each quarantined message, rewritten into the usual form, parsed again and held against silver.
WITH rejected AS ($payload_quarantine),
known AS ($silver_merge),
opened AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS whole FROM rejected),
unwrapped AS (SELECT *, if(json_array_length(whole) = 1, whole -> 0, whole) AS one FROM opened),
respelled AS (
    SELECT * REPLACE (
        CASE WHEN json_type(one) = 'OBJECT' THEN
            '{' || array_to_string([to_json(lower(k)) || ':' || coalesce(one -> k, 'null')
                                    FOR k IN json_keys(one)], ',') || '}'
        END AS payload)
    FROM unwrapped
),
bronze AS (
    SELECT * REPLACE (regexp_replace(payload, '"timestamp":"(\d\d)/(\d\d)/(\d{4}) (\d\d)h(\d\d)"',
                                     '"timestamp":"\3-\2-\1T\4:\5:00"') AS payload)
    FROM respelled
),
reread AS (
    SELECT p.*, r.reason, p.payload <> r.payload AS day_first,
           row_number() OVER (PARTITION BY is_valid, ride_id, event_time
                              ORDER BY p.msg_time, p.topic, p.msg_partition, p.msg_offset) AS turn
    FROM ($parsed_bronze) p JOIN respelled r USING (topic, msg_partition, msg_offset)
)
SELECT topic, msg_partition, msg_offset, reason,
       if(turn > 1 OR EXISTS (
              FROM known k
              WHERE k.ride_id = m.ride_id
                AND (k.event_time = m.event_time
                     OR m.day_first AND k.status = m.status
                        AND epoch_us(k.event_time) - epoch_us(m.event_time) BETWEEN 0 AND 59999999)
          ), 'duplicate', 'inserted') AS outcome,
       ride_id, status, event_time, driver_id, passenger_id,
       origin_lat, origin_lon, dest_lat, dest_lon, fare, rating
FROM reread m WHERE is_valid
UNION ALL BY NAME
SELECT topic, msg_partition, msg_offset, reason, 'unrecoverable' AS outcome
FROM reread WHERE NOT is_valid
