-- Trips cut at the hours. The peak of an hour lies at the start of one of its pieces.
WITH pieces AS (
    SELECT ride_id, hour_us, greatest(start_us, hour_us) AS from_us,
           least(end_us, hour_us + 3600000000) AS to_us
    FROM (
        SELECT ride_id, epoch_us(started_at) AS start_us, epoch_us(completed_at) AS end_us,
               unnest(range(epoch_us(date_trunc('hour', timezone('UTC', started_at))),
                            epoch_us(completed_at), 3600000000)) AS hour_us
        FROM ($plausible_trips)
    )
)
SELECT timezone('UTC', make_timestamp(hour_us)) AS hour_start, count(*) AS trip_count,
       max((SELECT count(*) FROM pieces b
            WHERE b.hour_us = a.hour_us AND b.from_us <= a.from_us AND a.from_us < b.to_us))
           AS peak_trips,
       sum(to_us - from_us) / 1e6 AS trip_seconds
FROM pieces a
GROUP BY hour_us
