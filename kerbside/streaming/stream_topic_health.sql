-- Messages per hour and partition.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', msg_time))) AS hour_start,
       topic, msg_partition, count(*) AS message_count,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS byte_count,
       count(*) FILTER (NOT is_valid) AS invalid_count,
       max(msg_offset) AS last_offset,
       10 * invalid_count > message_count AS alert
FROM ($parsed_messages)
GROUP BY hour_start, topic, msg_partition
