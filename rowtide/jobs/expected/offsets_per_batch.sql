SELECT
    batch_no,
    partition_id,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) AS messages
FROM (
    SELECT
        *,
        (row_number() OVER (ORDER BY msg_time, partition_id, msg_offset) - 1) // 10000 AS batch_no
    FROM employee_messages
)
GROUP BY batch_no, partition_id
