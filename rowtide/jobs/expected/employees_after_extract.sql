SELECT s.* FROM employee_extract AS s LEFT JOIN employees USING (emp_id)
UNION ALL
SELECT * FROM employees ANTI JOIN employee_extract USING (emp_id)
