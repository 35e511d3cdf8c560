-- Every paid row as a copy, a further completion or its ride's first completion.
WITH classified AS (
    SELECT event_date, (try_cast(fare::VARCHAR AS DECIMAL(19, 2)) * 100) AS cents,
           CASE WHEN row_number() OVER (PARTITION BY ride_id, event_time) > 1 THEN 'copied'
                WHEN event_time > min(event_time) OVER (PARTITION BY ride_id) THEN 'rebilled'
                ELSE 'net'
           END AS kind
    FROM ($paid_events)
)
SELECT event_date, sum(cents)::BIGINT AS reported_cents,
       sum(if(kind = 'copied', cents, 0))::BIGINT AS copied_cents,
       sum(if(kind = 'rebilled', cents, 0))::BIGINT AS rebilled_cents,
       sum(if(kind = 'net', cents, 0))::BIGINT AS net_cents
FROM classified
GROUP BY event_date
