WITH applied AS (
    FROM reduced_changes
    QUALIFY emp_id IS NULL OR batch_id = max(batch_id) OVER (PARTITION BY emp_id)
)
SELECT record.* FROM applied LEFT JOIN employees USING (emp_id)
UNION ALL
SELECT * FROM employees ANTI JOIN applied USING (emp_id)
