-- The valid deliveries in bronze.
SELECT * EXCLUDE (topic, msg_partition, msg_offset, msg_time, payload, is_object, is_valid)
FROM ($parsed_payloads)
WHERE is_valid
