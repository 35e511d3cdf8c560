-- The rides with several rows in one fact.
SELECT table_name, ride_id, count(*) AS row_count, count(DISTINCT ended_at) AS distinct_times
FROM (
    SELECT 'completed_rides', ride_id, completed_at FROM ($completed_rides)
    UNION ALL SELECT 'cancelled_rides', ride_id, cancelled_at FROM ($cancelled_rides)
) AS facts(table_name, ride_id, ended_at)
GROUP BY ALL
HAVING count(*) > 1
