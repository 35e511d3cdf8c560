-- The size of each gold table and the source rows that it accounts for.
SELECT table_name, row_count, coalesce(covered, 0)::BIGINT AS rows_covered
FROM (
    SELECT 'completed_rides', count(*), count(*) FROM ($completed_rides)
    UNION ALL SELECT 'cancelled_rides', count(*), count(*) FROM ($cancelled_rides)
    UNION ALL SELECT 'driver_summary', count(*), sum(ride_count) FROM ($driver_summary)
    UNION ALL SELECT 'driver_ratings', count(*), sum(rating_count) FROM ($driver_ratings)
    UNION ALL SELECT 'hourly_demand', count(*), sum(event_count) FROM ($hourly_demand)
    UNION ALL SELECT 'daily_cancellation_rate', count(*), sum(event_count)
              FROM ($daily_cancellation_rate)
) AS sizes(table_name, row_count, covered)
