-- Each declared rule against the distinct values of its column.
WITH tally AS (
    SELECT column_name, if(column_type = 'DOUBLE' AND text = '-0.0', '0.0', text) AS value,
           count(*) AS copies
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ride_events)
         UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE ride_events) USING (column_name)
    GROUP BY ALL
),
usable AS (
    SELECT quality_rules.*
    FROM quality_rules JOIN (DESCRIBE ride_events) USING (column_name)
    WHERE rule_kind IN ('not_null', 'unique')
       OR (rule_kind, column_type) IN (('range', 'DOUBLE'), ('accepted_values', 'VARCHAR'))
),
counted AS (
    SELECT rule_id, coalesce(sum(CASE
               WHEN value IS NULL THEN if(rule_kind = 'not_null', copies, 0)
               WHEN rule_kind = 'unique' THEN if(copies > 1, 1, 0)
               WHEN rule_kind = 'accepted_values'
                   THEN if(list_contains(allowed_values, value), 0, copies)
               WHEN rule_kind = 'range'
                   THEN if(isnan(number) OR number < min_value OR number > max_value, copies, 0)
           END), 0)::BIGINT AS failures
    FROM usable
    LEFT JOIN (SELECT *, try_cast(value AS DOUBLE) AS number FROM tally) USING (column_name)
    GROUP BY rule_id
)
SELECT rule_id, column_name, rule_kind, failures,
       CASE WHEN failures IS NULL THEN 'invalid' WHEN failures = 0 THEN 'pass' ELSE 'fail' END
           AS outcome
FROM quality_rules LEFT JOIN counted USING (rule_id)
