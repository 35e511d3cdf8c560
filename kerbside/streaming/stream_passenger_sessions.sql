-- Each passenger's events, cut wherever more than an hour passes.
WITH marked AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER visits) > 3600000000 AS is_break
    FROM ($distinct_events)
    WHERE passenger_id IS NOT NULL
    WINDOW visits AS (PARTITION BY passenger_id ORDER BY event_time)
),
numbered AS (
    SELECT *,
           sum(if(is_break, 1, 0)) OVER (PARTITION BY passenger_id ORDER BY event_time) AS visit
    FROM marked
)
SELECT passenger_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count, count(*) FILTER (status = 'requested') AS request_count,
       bool_or(status = 'completed') AS served
FROM numbered
GROUP BY passenger_id, visit
