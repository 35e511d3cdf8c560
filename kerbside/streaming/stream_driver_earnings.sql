-- The driver dimension from each event's earliest message, with the first and last message date.
WITH earliest AS (
    SELECT *, timezone('UTC', msg_time)::DATE AS delivery
    FROM ($parsed_messages)
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY ride_id, event_time
                               ORDER BY msg_time, topic, msg_partition, msg_offset) = 1
),
spans AS (
    SELECT driver_id, min(delivery) AS first_delivery, max(delivery) AS last_delivery
    FROM earliest WHERE status = 'completed' AND fare IS NOT NULL GROUP BY driver_id
)
SELECT *
FROM (WITH ride_events AS (SELECT * FROM earliest) SELECT * FROM ($driver_summary))
JOIN spans USING (driver_id)
