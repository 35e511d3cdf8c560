-- Cancellations per hundred distinct rides, day by day.
SELECT *, ((20000 * cancelled_count + ride_count) // (2 * ride_count)) / 100 AS cancellation_pct
FROM (
    SELECT year(event_date) AS year, month(event_date) AS month, day(event_date) AS day,
           count(*) AS event_count, count(DISTINCT ride_id) AS ride_count,
           count(*) FILTER (status = 'cancelled') AS cancelled_count
    FROM ($described_events)
    GROUP BY ALL
)
ORDER BY year, month, day
