-- Every row of every gold table, as JSON.
SELECT 'completed_rides' AS table_name, to_json(t) AS record FROM ($completed_rides) t
UNION ALL SELECT 'cancelled_rides', to_json(t) FROM ($cancelled_rides) t
UNION ALL SELECT 'driver_summary', to_json(t) FROM ($driver_summary) t
UNION ALL SELECT 'driver_ratings', to_json(t) FROM ($driver_ratings) t
UNION ALL SELECT 'hourly_demand', to_json(t) FROM ($hourly_demand) t
UNION ALL SELECT 'daily_cancellation_rate', to_json(t) FROM ($daily_cancellation_rate) t
