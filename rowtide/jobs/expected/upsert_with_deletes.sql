WITH deletes AS (
    SELECT try(decode(msg_key)) AS emp_id, max(log_order) AS deleted_at
    FROM records
    WHERE msg_value IS NULL
    GROUP BY msg_key
),
never_deleted AS (SELECT * FROM employees ANTI JOIN deletes USING (emp_id))
SELECT record.*
FROM last_records LEFT JOIN deletes USING (emp_id) LEFT JOIN never_deleted USING (emp_id)
WHERE deleted_at IS NULL OR deleted_at < log_order
UNION ALL
SELECT * FROM never_deleted ANTI JOIN last_records USING (emp_id)
