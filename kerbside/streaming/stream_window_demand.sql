-- Distinct events per quarter hour.
SELECT timezone('UTC', time_bucket(INTERVAL 15 MINUTES, timezone('UTC', event_time)))
           AS window_start,
       count(*) AS event_count,
       count(*) FILTER (status = 'requested') AS requested_count,
       count(*) FILTER (status = 'completed') AS completed_count,
       count(*) FILTER (status = 'cancelled') AS cancelled_count
FROM (SELECT DISTINCT ride_id, event_time, status FROM ($parsed_messages) WHERE is_valid)
GROUP BY window_start
