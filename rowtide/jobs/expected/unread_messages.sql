WITH readers AS (
    SELECT consumer_group, partition_id FROM read_positions
    UNION
    SELECT consumer_group, unnest((SELECT list(DISTINCT partition_id) FROM employee_messages))
    FROM read_positions
),
positioned AS (FROM readers LEFT JOIN read_positions USING (consumer_group, partition_id))
SELECT r.*, count(msg_offset) AS unread_messages, min(msg_time) AS oldest_unread
FROM positioned AS r
LEFT JOIN employee_messages AS m
    ON m.partition_id = r.partition_id AND msg_offset >= coalesce(next_offset, msg_offset)
GROUP BY ALL
