-- Each driver's events, cut wherever more than two hours pass.
WITH marked AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER career) > 7200000000 AS is_break
    FROM ($distinct_events)
    WHERE driver_id IS NOT NULL
    WINDOW career AS (PARTITION BY driver_id ORDER BY event_time)
),
numbered AS (
    SELECT *, sum(if(is_break, 1, 0)) OVER (PARTITION BY driver_id ORDER BY event_time) AS shift
    FROM marked
)
SELECT driver_id, min(event_time) AS shift_start, max(event_time) AS shift_end,
       count(*) AS event_count, count(DISTINCT ride_id) AS ride_count,
       coalesce(sum(fare) FILTER (status = 'completed' AND isfinite(fare)), 0) AS revenue,
       revenue / nullif((epoch_us(shift_end) - epoch_us(shift_start)) / 3.6e9, 0)
           AS revenue_per_hour
FROM numbered
GROUP BY driver_id, shift
