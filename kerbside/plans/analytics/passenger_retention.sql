-- Active passengers per cohort and week.
WITH active AS (
    SELECT DISTINCT passenger_id, date_trunc('week', event_date)::DATE AS week,
           min(week) OVER (PARTITION BY passenger_id) AS cohort_week
    FROM ($described_events)
    WHERE status = 'completed' AND passenger_id IS NOT NULL
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT passenger_id) AS cohort_size FROM active GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_count,
       cohort_size, 100 * count(*) / cohort_size AS retention_pct
FROM active JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
