SELECT
    s.emp_id,
    if(count(t.emp_id) = 0, 'missing', 'differs') AS status,
    partition_id,
    msg_offset,
    count(t.emp_id) AS stored_rows,
    count(t.emp_id) FILTER (t IS DISTINCT FROM record) AS differing_rows
FROM last_records AS s LEFT JOIN employees AS t ON s.emp_id = t.emp_id
GROUP BY s.emp_id, partition_id, msg_offset
HAVING stored_rows = 0 OR differing_rows > 0
