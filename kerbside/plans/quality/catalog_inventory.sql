-- The columns and sizes of the gold tables.
SELECT table_name, column_name, column_number, data_type, row_count FROM (
    (WITH subject AS ($completed_rides)
     SELECT 'completed_rides' AS table_name, * FROM ($column_statistics))
    UNION ALL
    (WITH subject AS ($cancelled_rides) SELECT 'cancelled_rides', * FROM ($column_statistics))
    UNION ALL
    (WITH subject AS ($driver_summary) SELECT 'driver_summary', * FROM ($column_statistics))
    UNION ALL
    (WITH subject AS ($driver_ratings) SELECT 'driver_ratings', * FROM ($column_statistics))
    UNION ALL
    (WITH subject AS ($hourly_demand) SELECT 'hourly_demand', * FROM ($column_statistics))
    UNION ALL
    (WITH subject AS ($daily_cancellation_rate)
     SELECT 'daily_cancellation_rate', * FROM ($column_statistics))
)
