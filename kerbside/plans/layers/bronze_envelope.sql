-- Every message with its value as text and the date on which it landed.
SELECT topic, msg_partition, msg_offset, msg_time, msg_time_type, decode(msg_value) AS payload,
       year(timezone('UTC', msg_time))::INT AS year,
       month(timezone('UTC', msg_time))::INT AS month,
       day(timezone('UTC', msg_time))::INT AS day
FROM ride_messages
