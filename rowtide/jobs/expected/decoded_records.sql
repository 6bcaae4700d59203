SELECT partition_id, msg_offset, record.* FROM records
