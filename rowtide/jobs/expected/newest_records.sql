SELECT record.*, partition_id, msg_offset
FROM records
WHERE emp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY ts DESC NULLS LAST, log_order DESC) = 1
