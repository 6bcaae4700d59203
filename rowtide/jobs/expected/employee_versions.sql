WITH opening AS (
    SELECT *, (employee_name, department, state, salary, age, bonus) AS tracked
    FROM records
    WHERE emp_id IS NOT NULL
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY emp_id ORDER BY log_order)
)
SELECT
    record.*,
    row_number() OVER along AS version_no,
    msg_time AS valid_from,
    lead(msg_time) OVER along AS valid_to,
    valid_to IS NULL AS is_current
FROM opening
WINDOW along AS (PARTITION BY emp_id ORDER BY log_order)
