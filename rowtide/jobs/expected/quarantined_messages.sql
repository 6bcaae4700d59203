SELECT
    partition_id,
    msg_offset,
    CASE
        WHEN msg_value IS NULL THEN 'tombstone'
        WHEN msg_value = ''::BLOB THEN 'empty'
        WHEN members IS NULL THEN 'unreadable'
        WHEN list_count([members[name] FOR name IN ['salary', 'age', 'bonus', 'ts']])
            > list_count([salary, age, bonus, ts]) THEN 'mistyped'
        WHEN emp_id IS NULL THEN 'no_key'
    END AS reason,
    octet_length(msg_value)::INT AS payload_bytes
FROM records
WHERE reason IS NOT NULL
