-- Every ride followed from its request through the stages, one after another.
WITH RECURSIVE reached(ride_id, request_date, stage, reached_at) AS (
    SELECT ride_id, event_date, 1, event_time FROM ($first_requests)
    UNION ALL
    SELECT ride_id, request_date, stage + 1, min(event_time)
    FROM reached JOIN ride_events USING (ride_id)
    WHERE status = ['accepted', 'arrived', 'in_progress', 'completed'][stage]
      AND event_time > reached_at
    GROUP BY ride_id, request_date, stage
)
SELECT request_date,
       count(*) FILTER (stage = 1) AS requested_count,
       count(*) FILTER (stage = 2) AS accepted_count,
       count(*) FILTER (stage = 3) AS arrived_count,
       count(*) FILTER (stage = 4) AS in_progress_count,
       count(*) FILTER (stage = 5) AS completed_count,
       100 * completed_count / requested_count AS completion_pct
FROM reached
GROUP BY request_date
