SELECT
    unnest(['emp_id', 'employee_name', 'department', 'state', 'salary', 'age', 'bonus', 'ts'])
        AS column_name,
    unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS ordinal,
    unnest(['string', 'string', 'string', 'string', 'int', 'int', 'int', 'bigint']) AS data_type,
    unnest([emp_id, employee_name, department, state, salary, age, bonus, ts]) AS filled_rows
FROM (SELECT count(COLUMNS(*)) FROM employees)
