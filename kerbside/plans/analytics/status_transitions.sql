-- Neighbouring events of a ride, by pair of statuses.
WITH steps AS (
    SELECT if(status IN ('requested', 'accepted', 'arrived', 'in_progress',
                         'completed', 'cancelled'), status, 'other') AS to_status,
           lag(to_status) OVER ride AS from_status,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER ride)) / 1e6 AS seconds
    FROM ($distinct_events)
    WINDOW ride AS (PARTITION BY ride_id ORDER BY event_time)
)
SELECT from_status, to_status, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       avg(seconds) AS mean_seconds,
       list_sort(list(seconds))[(count(*) + 1) // 2] AS median_seconds
FROM steps
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
