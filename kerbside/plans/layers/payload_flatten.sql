-- The event inside every message.
SELECT * EXCLUDE (topic, msg_partition, msg_offset, msg_time, payload, is_object, is_valid)
FROM ($parsed_messages)
