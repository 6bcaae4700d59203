-- Where the pay of a stored employee has changed, take the new pay and its time.
SELECT
    CASE
        WHEN s.emp_id IS NULL OR (s.salary <=> t.salary AND s.bonus <=> t.bonus) THEN 'keep'
        ELSE 'update'
    END AS merge_action,
    t.emp_id,
    t.employee_name,
    t.department,
    t.state,
    if(merge_action = 'update', s.salary, t.salary) AS salary,
    t.age,
    if(merge_action = 'update', s.bonus, t.bonus) AS bonus,
    if(merge_action = 'update', s.ts, t.ts) AS ts
FROM {catalogName}.{dataBaseName}.{tableName} AS t
{outer} JOIN {source} AS s ON s.emp_id = t.emp_id
WHERE t.emp_id IS NOT NULL
