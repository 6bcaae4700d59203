WITH sheets AS (
    SELECT emp_id, work_date, clock_in, minutes_worked
    FROM timesheets
    WHERE emp_id IS NOT NULL AND work_date IS NOT NULL
    QUALIFY log_order = max(log_order) OVER (PARTITION BY emp_id, work_date)
),
known AS (
    SELECT emp_id, msg_time, log_order, department, state, salary, 'topic' AS place FROM records
    UNION ALL (
        SELECT DISTINCT ON (emp_id) emp_id, NULL, 0, department, state, salary, 'table'
        FROM employees
        ORDER BY ts DESC, employee_name DESC, department DESC, state DESC, salary DESC
    )
)
SELECT DISTINCT ON (s.emp_id, work_date)
    s.*, department, state, salary, coalesce(place, 'none') AS found_in
FROM sheets AS s
LEFT JOIN known AS k ON k.emp_id = s.emp_id AND (msg_time IS NULL OR msg_time <= clock_in)
ORDER BY log_order DESC
