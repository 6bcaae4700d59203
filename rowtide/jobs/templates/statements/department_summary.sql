-- A dry run: what the batch holds for each department.
SELECT
    batch_id,
    department,
    count(*) AS records,
    count(DISTINCT emp_id) AS distinct_ids,
    sum(salary) AS salary_total
FROM {source}
GROUP BY batch_id, department
