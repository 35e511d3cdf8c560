-- Each event of bronze as its earliest valid message told it.
WITH chosen AS (
    SELECT * FROM ($parsed_payloads)
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY ride_id, event_time
                               ORDER BY msg_time, topic, msg_partition, msg_offset) = 1
)
$filed_events
