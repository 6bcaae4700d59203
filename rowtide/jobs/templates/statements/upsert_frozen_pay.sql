-- Upsert, but leave the salary and bonus of stored employees as they are.
MERGE INTO {catalogName}.{dataBaseName}.{tableName} AS t
USING {source} AS s ON s.emp_id = t.emp_id AND {spread}
WHEN MATCHED THEN UPDATE SET
    employee_name = s.employee_name,
    department = s.department,
    state = s.state,
    age = s.age,
    ts = s.ts
WHEN NOT MATCHED THEN INSERT *
