-- Percentiles of the wait for the driver.
SELECT isodow(timezone('UTC', requested_at))::INT AS iso_weekday,
       hour(timezone('UTC', requested_at))::INT AS hour_of_day,
       count(*) AS ride_count,
       list_sort(list(wait_seconds))[(50 * count(*) + 99) // 100] AS p50_seconds,
       list_sort(list(wait_seconds))[(90 * count(*) + 99) // 100] AS p90_seconds,
       list_sort(list(wait_seconds))[(99 * count(*) + 99) // 100] AS p99_seconds
FROM ($ride_lifecycle)
WHERE wait_seconds >= 0
GROUP BY ALL
