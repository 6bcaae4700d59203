WITH applied AS (
    SELECT emp_id, record
    FROM records
    LEFT JOIN (FROM read_positions WHERE consumer_group = 'spark-consumer') USING (partition_id)
    WHERE next_offset IS NULL OR msg_offset >= next_offset
    QUALIFY emp_id IS NULL OR log_order = max(log_order) OVER (PARTITION BY emp_id)
)
SELECT record.* FROM applied LEFT JOIN employees USING (emp_id)
UNION ALL
SELECT * FROM employees ANTI JOIN applied USING (emp_id)
