-- Bronze, and the messages at positions that it lacks.
SELECT topic, msg_partition, msg_offset, msg_time, msg_time_type, payload,
       year(timezone('UTC', msg_time))::INT AS year,
       month(timezone('UTC', msg_time))::INT AS month,
       day(timezone('UTC', msg_time))::INT AS day,
       false AS added
FROM ride_payloads
UNION ALL
SELECT *, true
FROM ($bronze_envelope) ANTI JOIN ride_payloads USING (topic, msg_partition, msg_offset)
