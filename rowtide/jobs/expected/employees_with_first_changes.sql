FROM employees
UNION ALL
SELECT record.*
FROM changes ANTI JOIN employees USING (emp_id)
WHERE emp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY batch_id, change_id) = 1
