-- Every bronze row as its position and its event.
SELECT * EXCLUDE (msg_time, payload, is_object, is_valid) FROM ($parsed_payloads)
