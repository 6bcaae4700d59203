FROM employees
UNION ALL
SELECT record.* FROM records
