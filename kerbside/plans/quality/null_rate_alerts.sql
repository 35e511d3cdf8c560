-- Each day's null shares against those of the seven days before.
WITH daily AS (
    SELECT event_date, column_name, count(*) AS row_count,
           count(*) FILTER (is_missing) AS null_count
    FROM (
        SELECT timezone('UTC', event_time)::DATE AS event_date,
               COLUMNS(* EXCLUDE (ride_id, status, event_time)) IS NULL
        FROM ride_events
    ) UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (event_date))))
    GROUP BY ALL
),
compared AS (
    SELECT *, sum(row_count) OVER past AS past_rows, sum(null_count) OVER past AS past_nulls
    FROM daily
    WINDOW past AS (PARTITION BY column_name ORDER BY event_date
                    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT event_date, column_name, row_count, null_count,
       100 * null_count / row_count AS null_pct,
       100 * past_nulls / past_rows AS baseline_pct,
       coalesce(10 * (null_count * past_rows - past_nulls * row_count) > row_count * past_rows,
                false) AS alert
FROM compared
