-- Every paid ride counted in its day, its month, its year and overall.
SELECT grain, period_name, count(*) AS ride_count, sum(fare) AS revenue, avg(fare) AS avg_fare,
       count(DISTINCT driver_id) AS driver_count, count(DISTINCT passenger_id) AS passenger_count
FROM (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain,
           unnest([strftime(event_date, '%Y-%m-%d'), strftime(event_date, '%Y-%m'),
                   strftime(event_date, '%Y'), 'all']) AS period_name
    FROM ($paid_events)
)
GROUP BY ALL
