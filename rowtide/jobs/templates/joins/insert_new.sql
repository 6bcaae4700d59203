-- Insert new employees and never change a stored one.
SELECT
    if(t.emp_id IS NULL, 'insert', 'keep') AS merge_action,
    coalesce(t.emp_id, s.emp_id) AS emp_id,
    if(merge_action = 'insert', s.employee_name, t.employee_name) AS employee_name,
    if(merge_action = 'insert', s.department, t.department) AS department,
    if(merge_action = 'insert', s.state, t.state) AS state,
    if(merge_action = 'insert', s.salary, t.salary) AS salary,
    if(merge_action = 'insert', s.age, t.age) AS age,
    if(merge_action = 'insert', s.bonus, t.bonus) AS bonus,
    if(merge_action = 'insert', s.ts, t.ts) AS ts
FROM {catalogName}.{dataBaseName}.{tableName} AS t
{outer} JOIN {source} AS s ON s.emp_id = t.emp_id
WHERE coalesce(t.emp_id, s.emp_id) IS NOT NULL
