-- Requests per cell and hour of the day.
SELECT floor(origin_lat * 100)::INT AS cell_lat, floor(origin_lon * 100)::INT AS cell_lon,
       hour(utc_time)::INT AS hour_of_day, count(*) AS request_count,
       count(*) FILTER (completed) AS completed_count,
       count(*) FILTER (cancelled) AS cancelled_count,
       100 * count(*) FILTER (cancelled) / count(*) AS cancellation_pct
FROM ($first_requests)
WHERE from_city
GROUP BY ALL
