-- Each ending counted in the four hour-long windows that hold it.
SELECT timezone('UTC', quarter - to_minutes(earlier)) AS window_start, count(*) AS ending_count,
       count(*) FILTER (status = 'cancelled') AS cancelled_count,
       100 * cancelled_count / ending_count AS cancellation_pct,
       ending_count >= 10 AND 3 * cancelled_count > ending_count AS alert
FROM (
    SELECT status, time_bucket(INTERVAL 15 MINUTES, utc_time) AS quarter,
           unnest([0, 15, 30, 45]) AS earlier
    FROM ($distinct_events)
    WHERE status IN ('completed', 'cancelled')
)
GROUP BY window_start
