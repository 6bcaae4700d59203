SELECT
    partition_id,
    lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing_offsets,
    msg_time AS resumed_at
FROM employee_messages
QUALIFY missing_offsets > 0
