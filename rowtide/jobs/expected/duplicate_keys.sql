SELECT
    emp_id,
    count(*) AS stored_rows,
    count(DISTINCT t) AS distinct_rows,
    min(ts) AS min_ts,
    max(ts) AS max_ts
FROM employees AS t
WHERE emp_id IS NOT NULL
GROUP BY emp_id
HAVING stored_rows > 1
