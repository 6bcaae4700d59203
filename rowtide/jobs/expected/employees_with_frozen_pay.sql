WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_id) <= 4 AS before_freeze FROM reduced_changes
),
outcomes AS (
    SELECT
        emp_id,
        arg_min(record, batch_id) AS earliest,
        arg_max(record, batch_id) FILTER (before_freeze) AS at_freeze,
        arg_max(record, batch_id) AS latest
    FROM numbered
    WHERE emp_id IS NOT NULL
    GROUP BY emp_id
),
paid AS (
    SELECT latest.*, coalesce(at_freeze, if(t.emp_id IS NULL, earliest, t)) AS pay
    FROM outcomes AS s LEFT JOIN employees AS t ON s.emp_id = t.emp_id
)
SELECT * EXCLUDE (pay) REPLACE (pay.salary AS salary, pay.bonus AS bonus) FROM paid
UNION ALL
SELECT * FROM employees ANTI JOIN outcomes USING (emp_id)
UNION ALL
SELECT record.* FROM changes WHERE emp_id IS NULL
