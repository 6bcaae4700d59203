WITH applied AS (FROM last_records UNION ALL FROM records WHERE emp_id IS NULL)
SELECT record.* FROM applied LEFT JOIN employees USING (emp_id)
UNION ALL
SELECT * FROM employees ANTI JOIN applied USING (emp_id)
