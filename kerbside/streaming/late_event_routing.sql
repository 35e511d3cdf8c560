-- Events by the day on which they happened and the day on which they first landed.
SELECT event_date, landed_date, (landed_date - event_date)::INT AS days_late,
       count(*) AS event_count
FROM (
    SELECT timezone('UTC', event_time)::DATE AS event_date,
           timezone('UTC', min(msg_time))::DATE AS landed_date
    FROM ($parsed_messages)
    WHERE is_valid
    GROUP BY ride_id, event_time
)
GROUP BY ALL
