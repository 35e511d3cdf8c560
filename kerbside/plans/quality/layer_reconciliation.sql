-- Every bronze row classified, and the classes counted per landing day.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY topic, msg_partition, msg_offset) AS copy_number
    FROM ($parsed_payloads)
),
classified AS (
    SELECT timezone('UTC', msg_time)::DATE AS landed_date,
           CASE WHEN copy_number > 1 THEN 'repeated'
                WHEN NOT is_valid THEN 'invalid'
                WHEN rank() OVER (PARTITION BY is_valid, ride_id, event_time
                                  ORDER BY msg_time, topic, msg_partition, msg_offset) > 1
                    THEN 'redelivered'
                WHEN EXISTS (FROM ride_events e
                             WHERE e.ride_id = n.ride_id AND e.event_time = n.event_time)
                    THEN 'stored'
                ELSE 'missing'
           END AS fate
    FROM numbered n
)
SELECT landed_date, count(*) AS row_count,
       count(*) FILTER (fate = 'repeated') AS repeated_count,
       count(*) FILTER (fate = 'invalid') AS invalid_count,
       count(*) FILTER (fate = 'redelivered') AS redelivered_count,
       count(*) FILTER (fate = 'stored') AS stored_count,
       count(*) FILTER (fate = 'missing') AS missing_count
FROM classified
GROUP BY landed_date
