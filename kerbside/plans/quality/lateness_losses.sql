-- The events whose every message is at least so many hours behind the newest event before it.
WITH events AS (
    SELECT min(behind) AS behind
    FROM (
        SELECT ride_id, event_time,
               epoch_us(max(event_time) OVER (ORDER BY msg_time)) - epoch_us(event_time) AS behind
        FROM ($parsed_messages)
        WHERE is_valid
    )
    GROUP BY ride_id, event_time
)
SELECT lateness_hours,
       (SELECT count(*) FROM events) AS event_count,
       (SELECT count(*) FROM events WHERE behind >= lateness_hours * 3600000000) AS at_risk_count,
       (SELECT avg(if(behind >= lateness_hours * 3600000000, 100, 0)) FROM events) AS at_risk_pct
FROM unnest([1, 3, 6, 12, 24, 72, 168]) AS bounds(lateness_hours)
