SELECT partition_id, msg_offset, msg_time, octet_length(msg_value)::INT AS payload_bytes
FROM last_records
