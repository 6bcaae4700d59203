-- Where the pay of a stored employee has changed, take the new pay and its time.
MERGE INTO {catalogName}.{dataBaseName}.{tableName} AS t
USING {source} AS s ON s.emp_id = t.emp_id
WHEN MATCHED AND NOT (s.salary <=> t.salary AND s.bonus <=> t.bonus) THEN UPDATE SET
    salary = s.salary,
    bonus = s.bonus,
    ts = s.ts
