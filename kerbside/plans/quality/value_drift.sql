-- The widest gap between two running shares, taken at every value of either side.
WITH arrivals AS (
    SELECT timezone('UTC', msg_time)::DATE AS landed_date,
           origin_lat, origin_lon, dest_lat, dest_lon, fare, rating
    FROM ($parsed_messages) WHERE is_valid
),
sides AS (
    SELECT *, 1 AS own FROM arrivals
    UNION ALL
    SELECT landed_date, origin_lat, origin_lon, dest_lat, dest_lon, fare, rating, 0
    FROM (SELECT DISTINCT * FROM ride_events), (SELECT DISTINCT landed_date FROM arrivals)
),
cells AS (
    SELECT *, coalesce(isfinite(x), false)::INT AS counts
    FROM sides UNPIVOT INCLUDE NULLS
         (x FOR column_name IN (origin_lat, origin_lon, dest_lat, dest_lon, fare, rating))
),
ranked AS (
    SELECT landed_date, column_name,
           sum(counts * own) OVER up_to AS i, sum(counts * (1 - own)) OVER up_to AS j,
           sum(counts * own) OVER whole AS n, sum(counts * (1 - own)) OVER whole AS m
    FROM cells
    WINDOW whole AS (PARTITION BY landed_date, column_name),
           up_to AS (PARTITION BY landed_date, column_name ORDER BY x)
)
SELECT landed_date, column_name, n::BIGINT AS value_count, m::BIGINT AS baseline_count,
       max(abs(i * m - j * n)) / nullif(n * m, 0) AS distance,
       10 * max(abs(i * m - j * n)) > n * m AND least(n, m) >= 1000 AS alert
FROM ranked
GROUP BY landed_date, column_name, n, m
