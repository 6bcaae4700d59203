WITH applied AS (FROM last_records UNION ALL FROM records WHERE emp_id IS NULL)
SELECT record.*, if(in_first_week, NULL, members['job_title'] ->> '$') AS job_title
FROM applied LEFT JOIN employees USING (emp_id)
UNION ALL
SELECT *, NULL FROM employees ANTI JOIN applied USING (emp_id)
