-- Overwrite every stored row of a known employee, nulls included, and insert all other records.
SELECT
    CASE
        WHEN t.emp_id IS NULL THEN 'insert'
        WHEN s.emp_id IS NULL THEN 'keep'
        ELSE 'update'
    END AS merge_action,
    coalesce(t.emp_id, s.emp_id) AS emp_id,
    if(merge_action = 'keep', t.employee_name, s.employee_name) AS employee_name,
    if(merge_action = 'keep', t.department, s.department) AS department,
    if(merge_action = 'keep', t.state, s.state) AS state,
    if(merge_action = 'keep', t.salary, s.salary) AS salary,
    if(merge_action = 'keep', t.age, s.age) AS age,
    if(merge_action = 'keep', t.bonus, s.bonus) AS bonus,
    if(merge_action = 'keep', t.ts, s.ts) AS ts
FROM {catalogName}.{dataBaseName}.{tableName} AS t
{outer} JOIN {source} AS s ON s.emp_id = t.emp_id
