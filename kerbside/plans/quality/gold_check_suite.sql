-- The failures of each of the fifteen checks on gold.
WITH declared(table_name, column_name, kinds) AS (VALUES
    ('completed_rides', 'ride_id', ['not_null', 'unique']),
    ('completed_rides', 'driver_id', ['not_null']),
    ('completed_rides', 'fare', ['not_null']),
    ('cancelled_rides', 'ride_id', ['not_null', 'unique']),
    ('driver_summary', 'driver_id', ['not_null', 'unique']),
    ('driver_summary', 'ride_count', ['not_null']),
    ('hourly_demand', 'hour_of_day', ['not_null', 'unique']),
    ('daily_cancellation_rate', 'cancellation_pct', ['not_null']),
    ('driver_ratings', 'driver_id', ['not_null', 'unique']),
    ('driver_ratings', 'avg_rating', ['not_null'])
),
checks AS (SELECT table_name, column_name, unnest(kinds) AS rule_kind FROM declared),
tally AS (
    SELECT table_name, column_name, record ->> column_name AS value, count(*) AS copies
    FROM ($gold_records) JOIN declared USING (table_name)
    GROUP BY ALL
)
SELECT table_name, column_name, rule_kind,
       coalesce(if(rule_kind = 'not_null', sum(copies) FILTER (value IS NULL),
                   count(value) FILTER (copies > 1)), 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM checks LEFT JOIN tally USING (table_name, column_name)
GROUP BY table_name, column_name, rule_kind
