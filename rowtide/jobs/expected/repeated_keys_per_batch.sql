SELECT
    batch_id,
    emp_id,
    count(*) AS source_rows,
    count(DISTINCT record) AS distinct_records,
    if(
        emp_id IN (SELECT emp_id FROM employees)
            OR batch_id > min(batch_id) OVER (PARTITION BY emp_id),
        'fails',
        'inserts_duplicates'
    ) AS outcome
FROM changes
WHERE emp_id IS NOT NULL
GROUP BY batch_id, emp_id
QUALIFY source_rows > 1
