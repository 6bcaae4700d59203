SELECT
    partition_id,
    msg_offset,
    emp_id,
    ts,
    greatest(stored_ts, max(ts) OVER (PARTITION BY emp_id ORDER BY log_order)) AS newest_known_ts
FROM records
LEFT JOIN (SELECT emp_id, max(ts) AS stored_ts FROM employees GROUP BY emp_id) USING (emp_id)
WHERE emp_id IS NOT NULL
QUALIFY ts < newest_known_ts
