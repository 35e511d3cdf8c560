-- The profiles of the three raw tables.
SELECT * EXCLUDE (column_number) FROM (
    (WITH subject AS (FROM ride_messages)
     SELECT 'ride_messages' AS table_name, * FROM ($column_statistics))
    UNION ALL
    (WITH subject AS (FROM ride_payloads) SELECT 'ride_payloads', * FROM ($column_statistics))
    UNION ALL
    (WITH subject AS (FROM ride_outbox) SELECT 'ride_outbox', * FROM ($column_statistics))
)
