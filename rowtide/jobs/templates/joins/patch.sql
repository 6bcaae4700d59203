-- Upsert for senders that give only what changed: a null leaves the stored value alone.
SELECT
    CASE
        WHEN t.emp_id IS NULL THEN 'insert'
        WHEN s.emp_id IS NULL THEN 'keep'
        ELSE 'update'
    END AS merge_action,
    coalesce(t.emp_id, s.emp_id) AS emp_id,
    coalesce(s.employee_name, t.employee_name) AS employee_name,
    coalesce(s.department, t.department) AS department,
    coalesce(s.state, t.state) AS state,
    coalesce(s.salary, t.salary) AS salary,
    coalesce(s.age, t.age) AS age,
    coalesce(s.bonus, t.bonus) AS bonus,
    coalesce(s.ts, t.ts) AS ts
FROM {catalogName}.{dataBaseName}.{tableName} AS t
{outer} JOIN {source} AS s ON s.emp_id = t.emp_id
WHERE coalesce(t.emp_id, s.emp_id) IS NOT NULL
