SELECT partition_id, msg_offset, msg_time, octet_length(msg_value)::INT AS payload_bytes
FROM employee_messages
QUALIFY msg_value IS NULL OR row_number() OVER (
    PARTITION BY msg_key, msg_value ORDER BY msg_time, partition_id, msg_offset) = 1
