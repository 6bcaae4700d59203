WITH altered AS (
    SELECT t AS before, s AS after
    FROM employees AS t JOIN employee_extract AS s ON s.emp_id = t.emp_id
    WHERE t IS DISTINCT FROM s
)
SELECT 'insert' AS change_type, * FROM employee_extract ANTI JOIN employees USING (emp_id)
UNION ALL
SELECT 'update_before', before.* FROM altered
UNION ALL
SELECT 'update_after', after.* FROM altered
