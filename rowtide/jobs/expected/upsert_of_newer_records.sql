WITH newest AS (
    FROM records
    WHERE emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY ts DESC NULLS LAST, log_order DESC) = 1
)
SELECT unnest(if(s.emp_id IS NOT NULL AND (t.ts IS NULL OR s.ts >= t.ts), s.record, t))
FROM employees AS t FULL JOIN newest AS s ON s.emp_id = t.emp_id
