SELECT 'spark-consumer' AS consumer_group, partition_id, max(msg_offset) + 1 AS next_offset
FROM employee_messages
GROUP BY partition_id
