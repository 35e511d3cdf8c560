-- Neighbouring offsets that differ by more than one.
WITH offsets AS (
    SELECT topic, msg_partition, msg_offset, min(msg_time) AS msg_time
    FROM (SELECT * FROM ride_payloads UNION ALL BY NAME SELECT * FROM ride_messages)
    GROUP BY ALL
)
SELECT topic, msg_partition,
       msg_offset + 1 AS first_missing,
       lead(msg_offset) OVER in_order - 1 AS last_missing,
       lead(msg_offset) OVER in_order - 1 - msg_offset AS missing_count,
       msg_time AS time_before,
       lead(msg_time) OVER in_order AS time_after
FROM offsets
WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
