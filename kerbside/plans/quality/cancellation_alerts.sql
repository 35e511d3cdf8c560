-- Each day's cancellation rate against those of the fourteen days before.
WITH daily AS (
    SELECT event_date,
           100 * count(*) FILTER (status = 'cancelled') / count(DISTINCT ride_id)
               AS cancellation_pct
    FROM ($distinct_events)
    GROUP BY event_date
),
compared AS (
    SELECT *, count(*) OVER past AS baseline_days,
           if(baseline_days >= 7, avg(cancellation_pct) OVER past, NULL) AS baseline_mean,
           if(baseline_days >= 7, stddev_samp(cancellation_pct) OVER past, NULL) AS baseline_sd
    FROM daily
    WINDOW past AS (ORDER BY event_date
                    RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT *, coalesce(cancellation_pct - baseline_mean > greatest(3 * baseline_sd, 1), false) AS alert
FROM compared
