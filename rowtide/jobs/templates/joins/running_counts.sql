-- Add each employee's totals for the batch to the stored ones.
SELECT
    CASE
        WHEN t.emp_id IS NULL THEN 'insert'
        WHEN s.emp_id IS NULL THEN 'keep'
        ELSE 'update'
    END AS merge_action,
    coalesce(t.emp_id, s.emp_id) AS emp_id,
    zeroifnull(t.messages) + zeroifnull(s.messages) AS messages,
    least(t.first_seen, s.first_seen) AS first_seen,
    greatest(t.last_seen, s.last_seen) AS last_seen,
    least(t.min_salary, s.min_salary) AS min_salary,
    greatest(t.max_salary, s.max_salary) AS max_salary
FROM {catalogName}.{dataBaseName}.{tableName} AS t
{outer} JOIN {source} AS s ON s.emp_id = t.emp_id
