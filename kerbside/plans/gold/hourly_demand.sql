-- Events per hour of the day.
SELECT hour(utc_time) AS hour_of_day, count(*) AS event_count,
       count(*) FILTER (status = 'completed') AS completed_count,
       count(*) FILTER (status = 'cancelled') AS cancelled_count
FROM ($described_events)
GROUP BY ALL
ORDER BY hour_of_day
