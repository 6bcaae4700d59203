SELECT
    emp_id,
    count(*) AS messages,
    count(DISTINCT partition_id) AS partition_count,
    count(*) - count(msg_key) AS unkeyed,
    count(DISTINCT partition_id) FILTER (is_last) > 1 AS last_is_tied
FROM (SELECT *, msg_time = max(msg_time) OVER (PARTITION BY emp_id) AS is_last FROM records)
WHERE emp_id IS NOT NULL
GROUP BY emp_id
HAVING partition_count > 1
