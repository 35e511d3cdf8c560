-- Fares far outside the quartiles of their distance band.
WITH rides AS (
    SELECT ride_id, event_time, fare, floor(km)::INT AS distance_band,
           (try_cast(fare::VARCHAR AS DECIMAL(19, 2)) * 100)::BIGINT AS cents
    FROM ($distinct_events)
    WHERE status = 'completed' AND isfinite(fare) AND from_city AND to_city
),
bands AS (
    SELECT distance_band,
           list_sort(list(cents))[(count(*) + 3) // 4] AS q1_cents,
           list_sort(list(cents))[(3 * count(*) + 3) // 4] AS q3_cents
    FROM rides
    GROUP BY distance_band
    HAVING count(*) >= 10
)
SELECT ride_id, event_time, fare, distance_band, q1_cents, q3_cents,
       if(cents < q1_cents, 'low', 'high') AS direction
FROM rides JOIN bands USING (distance_band)
WHERE greatest(q1_cents - cents, cents - q3_cents) > 3 * (q3_cents - q1_cents)
