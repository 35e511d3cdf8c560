-- Percentiles of the delay of valid messages.
WITH lags AS (
    SELECT DISTINCT timezone('UTC', msg_time)::DATE AS landed_date, topic, msg_partition,
           msg_offset, epoch_us(msg_time) - epoch_us(event_time) AS delay
    FROM ($parsed_payloads)
    WHERE is_valid
),
ranked AS (
    SELECT *, 100 * count(*) OVER (daily ORDER BY delay) AS reach, count(*) OVER daily AS size
    FROM lags
    WINDOW daily AS (PARTITION BY landed_date, topic, msg_partition)
)
SELECT landed_date, topic, msg_partition, count(*) AS message_count,
       min(delay) FILTER (reach >= 50 * size) AS p50_us,
       min(delay) FILTER (reach >= 95 * size) AS p95_us,
       min(delay) FILTER (reach >= 99 * size) AS p99_us,
       max(delay) AS max_us,
       count(*) FILTER (delay > 3600000000) AS late_count,
       count(*) FILTER (delay < 0) AS early_count
FROM ranked
GROUP BY ALL
