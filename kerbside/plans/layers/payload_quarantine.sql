-- Each invalid message with its first fault.
SELECT DISTINCT topic, msg_partition, msg_offset, msg_time, payload,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
            WHEN is_object IS NOT TRUE THEN 'not_an_object'
            WHEN ride_id IS NULL THEN 'no_ride_id'
            WHEN status IS NULL THEN 'no_status'
            ELSE 'no_event_time'
       END AS reason
FROM ($parsed_payloads)
WHERE NOT is_valid
