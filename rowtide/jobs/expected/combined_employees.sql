SELECT *
FROM (SELECT record.* FROM last_records)
FULL JOIN (
    SELECT DISTINCT ON (emp_id) emp_id, active, fte, hired_on, city
    FROM profiles
    ORDER BY log_order DESC
) USING (emp_id)
FULL JOIN (
    SELECT DISTINCT ON (emp_id)
        emp_id, members['reason'] ->> '$' AS leave_reason, msg_time AS left_at
    FROM payloads
    WHERE NOT is_employee_log AND topic = 'leavers'
    ORDER BY log_order DESC
) USING (emp_id)
WHERE emp_id IS NOT NULL
