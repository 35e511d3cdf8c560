-- The rows of a relation named bronze, each with the event in its payload.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM bronze
), extracted AS (
    SELECT *,
           [CASE WHEN json_type(doc, k) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> k END
            FOR k IN ['ride_id', 'status', 'driver_id', 'passenger_id', 'timestamp']] AS texts,
           [CASE WHEN json_type(doc, k) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN try_cast(doc ->> k AS DOUBLE) END
            FOR k IN ['origin_lat', 'origin_lon', 'dest_lat', 'dest_lon',
                      'destination_lat', 'destination_lon', 'fare', 'rating']] AS numbers
    FROM documents
)
SELECT topic, msg_partition, msg_offset, msg_time, payload,
       json_type(doc) = 'OBJECT' AS is_object,
       texts[1] AS ride_id,
       texts[2] AS status,
       CASE WHEN json_type(doc, 'timestamp') <> 'VARCHAR' THEN to_timestamp(texts[5]::BIGINT)
            WHEN regexp_matches(texts[5], 'T.*[Z+-]') THEN try_cast(texts[5] AS TIMESTAMPTZ)
            ELSE timezone('UTC', try_cast(texts[5] AS TIMESTAMP))
       END AS event_time,
       texts[3] AS driver_id,
       texts[4] AS passenger_id,
       numbers[1] AS origin_lat,
       numbers[2] AS origin_lon,
       coalesce(numbers[3], numbers[5]) AS dest_lat,
       coalesce(numbers[4], numbers[6]) AS dest_lon,
       numbers[7] AS fare,
       numbers[8] AS rating,
       ride_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL AS is_valid
FROM extracted
