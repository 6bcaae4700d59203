WITH stored AS (
    SELECT emp_id FROM employees
    UNION ALL
    SELECT emp_id FROM last_records ANTI JOIN employees USING (emp_id)
    UNION ALL
    SELECT emp_id FROM records WHERE emp_id IS NULL
)
SELECT
    'employees' AS table_name,
    (SELECT count(*) FROM records) AS messages_read,
    count(*) AS table_rows,
    count(DISTINCT emp_id) AS distinct_ids,
    count(*) - count(emp_id) AS keyless_rows
FROM stored
UNION ALL BY NAME
SELECT
    'profiles' AS table_name,
    count(*) AS messages_read,
    count(DISTINCT emp_id) AS distinct_ids,
    count(*) - count(emp_id) AS keyless_rows,
    distinct_ids + keyless_rows AS table_rows
FROM profiles
