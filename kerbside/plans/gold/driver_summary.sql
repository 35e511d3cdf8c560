-- Totals per driver, added up in millionths and rounded in integers, halves away from zero.
WITH totals AS (
    SELECT driver_id, count(*) AS rides, count(rating) AS ratings,
           sum(fare) AS rough_fares, sum(rating) AS rough_stars,
           sum(try_cast(round(fare * 1e6) AS HUGEINT)) AS fares,
           sum(try_cast(round(rating * 1e6) AS HUGEINT)) AS stars
    FROM ($completed_rides)
    GROUP BY driver_id
)
SELECT driver_id, rides AS ride_count,
       if(isfinite(rough_fares), sign(fares) * ((abs(fares) + 5000) // 10000) / 100,
          rough_fares) AS revenue,
       if(isfinite(rough_fares),
          sign(fares) * ((abs(fares) + 5000 * rides) // (10000 * rides)) / 100,
          rough_fares) AS avg_fare,
       if(isfinite(rough_stars),
          sign(stars) * ((abs(stars) + 5000 * ratings) // (10000 * ratings)) / 100,
          rough_stars) AS avg_rating
FROM totals
