WITH applied AS (
    SELECT emp_id, record
    FROM records
    WHERE COLUMNS('^(emp_id|employee_name|department|state|salary|age|bonus|ts)$') IS NOT NULL
    QUALIFY log_order = max(log_order) OVER (PARTITION BY emp_id)
)
SELECT record.* FROM applied LEFT JOIN employees USING (emp_id)
UNION ALL
SELECT * FROM employees ANTI JOIN applied USING (emp_id)
