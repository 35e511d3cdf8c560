-- The profile of a relation named subject.
WITH described AS (
    SELECT column_name, row_number() OVER ()::INT AS column_number,
           CASE column_type
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'BLOB' THEN 'binary'
               WHEN 'INTEGER' THEN 'int'
               WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
               ELSE lower(column_type)
           END AS data_type
    FROM (DESCRIBE SELECT * FROM subject)
),
cells AS (
    SELECT *, true AS is_cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM subject)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
measured AS (
    SELECT column_name, column_number, data_type, count(is_cell) AS row_count,
           count(is_cell) - count(value) AS null_count,
           min(number) AS min_value, max(number) AS max_value, avg(number) AS rough_mean,
           sum(try_cast(round(number * 1e6) AS HUGEINT)) AS total, count(number) AS numbers
    FROM (
        SELECT *, if(data_type IN ('double', 'int', 'bigint'), try_cast(value AS DOUBLE), NULL)
                      AS number
        FROM described LEFT JOIN cells USING (column_name)
    )
    GROUP BY ALL
)
SELECT column_name, column_number, data_type, row_count, null_count,
       if(row_count = 0, 0, ((20000 * null_count + row_count) // (2 * row_count)) / 100)
           AS null_pct,
       min_value, max_value,
       if(isfinite(rough_mean),
          sign(total) * ((abs(total) + 5000 * numbers) // (10000 * numbers)) / 100,
          rough_mean) AS mean_value
FROM measured
