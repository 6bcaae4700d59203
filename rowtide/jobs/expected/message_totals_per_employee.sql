SELECT
    emp_id,
    count(*) AS messages,
    min(msg_time) AS first_seen,
    max(msg_time) AS last_seen,
    min(salary) AS min_salary,
    max(salary) AS max_salary
FROM records
WHERE emp_id IS NOT NULL
GROUP BY emp_id
