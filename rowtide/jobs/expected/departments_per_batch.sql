SELECT
    batch_id,
    department,
    count(*) AS records,
    count(DISTINCT emp_id) AS distinct_ids,
    sum(salary)::BIGINT AS salary_total
FROM staged_changes
GROUP BY batch_id, department
