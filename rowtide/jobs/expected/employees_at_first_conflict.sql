WITH matches AS (
    SELECT *, emp_id IS NOT NULL AND (
        EXISTS (FROM employees AS t WHERE t.emp_id = changes.emp_id)
        OR batch_id > min(batch_id) OVER (PARTITION BY emp_id)
    ) AS is_matched
    FROM changes
),
failure AS (
    SELECT min(batch_id) AS failed_batch_id
    FROM (SELECT batch_id, emp_id FROM matches WHERE is_matched GROUP BY ALL HAVING count(*) > 1)
),
applied AS (FROM matches WHERE (batch_id >= (FROM failure)) IS NOT TRUE),
stored AS (FROM employees UNION ALL SELECT record.* FROM applied WHERE NOT is_matched),
updates AS (
    FROM applied WHERE is_matched QUALIFY batch_id = max(batch_id) OVER (PARTITION BY emp_id)
)
SELECT unnest(coalesce(s.record, t)), (FROM failure) AS failed_batch_id
FROM stored AS t LEFT JOIN updates AS s ON s.emp_id = t.emp_id
