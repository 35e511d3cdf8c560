-- Every string column's distinct values, joined to those of every other.
WITH texts AS (
    SELECT 'ride_events' AS table_name, ride_id, status, driver_id, passenger_id FROM ride_events
    UNION ALL SELECT 'ride_outbox', ride_id, status, driver_id, passenger_id FROM ride_outbox
    UNION ALL
    SELECT 'completed_rides', ride_id, NULL, driver_id, passenger_id FROM ($completed_rides)
    UNION ALL
    SELECT 'cancelled_rides', ride_id, NULL, driver_id, passenger_id FROM ($cancelled_rides)
    UNION ALL SELECT 'driver_summary', NULL, NULL, driver_id, NULL FROM ($driver_summary)
    UNION ALL SELECT 'driver_ratings', NULL, NULL, driver_id, NULL FROM ($driver_ratings)
),
tally AS (
    SELECT table_name, column_name, x, count(*) AS copies,
           count(*) OVER whole AS all_values, sum(count(*)) OVER whole AS all_rows
    FROM texts UNPIVOT (x FOR column_name IN (ride_id, status, driver_id, passenger_id))
    GROUP BY table_name, column_name, x
    WINDOW whole AS (PARTITION BY table_name, column_name)
)
SELECT a.table_name, a.column_name, b.table_name AS other_table, b.column_name AS other_column,
       a.all_values AS distinct_count, count(*) AS shared_count,
       (a.all_rows - sum(a.copies))::BIGINT AS orphan_rows,
       CASE WHEN count(*) = a.all_values AND count(*) = b.all_values THEN 'same'
            WHEN count(*) = a.all_values THEN 'within'
            WHEN count(*) = b.all_values THEN 'covers'
            ELSE 'overlaps'
       END AS relation
FROM tally a JOIN tally b USING (x)
WHERE a.table_name <> b.table_name OR a.column_name <> b.column_name
GROUP BY 1, 2, 3, 4, 5, a.all_rows, b.all_values
