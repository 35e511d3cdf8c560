-- Each dense cell with all the dense cells that it can reach step by step.
WITH RECURSIVE dense AS (
    SELECT floor(origin_lat * 500)::INT AS cell_lat, floor(origin_lon * 500)::INT AS cell_lon,
           count(*) AS request_count
    FROM ($first_requests)
    WHERE from_city
    GROUP BY cell_lat, cell_lon
    QUALIFY request_count * count(*) OVER () >= 2 * sum(request_count) OVER ()
),
reach(cell_lat, cell_lon, lat, lon, requests) AS (
    SELECT cell_lat, cell_lon, * FROM dense
    UNION
    SELECT reach.cell_lat, reach.cell_lon, dense.*
    FROM reach JOIN dense
      ON dense.cell_lat BETWEEN lat - 1 AND lat + 1 AND dense.cell_lon BETWEEN lon - 1 AND lon + 1
)
SELECT cell_lat, cell_lon, request_count,
       min(lat) AS hotspot_lat, first(lon ORDER BY lat, lon) AS hotspot_lon,
       count(*) AS hotspot_cells, sum(requests)::BIGINT AS hotspot_requests
FROM dense JOIN reach USING (cell_lat, cell_lon)
GROUP BY ALL
