-- Upsert for senders that give only what changed: a null leaves the stored value alone.
MERGE INTO {catalogName}.{dataBaseName}.{tableName} AS t
USING {source} AS s ON s.emp_id = t.emp_id AND {spread}
WHEN MATCHED THEN UPDATE SET
    employee_name = coalesce(s.employee_name, t.employee_name),
    department = coalesce(s.department, t.department),
    state = coalesce(s.state, t.state),
    salary = coalesce(s.salary, t.salary),
    age = coalesce(s.age, t.age),
    bonus = coalesce(s.bonus, t.bonus),
    ts = coalesce(s.ts, t.ts)
WHEN NOT MATCHED AND s.emp_id IS NOT NULL THEN INSERT *
