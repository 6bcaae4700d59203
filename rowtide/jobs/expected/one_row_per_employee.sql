SELECT DISTINCT ON (emp_id) *
FROM employees
WHERE emp_id IS NOT NULL
ORDER BY ts DESC, employee_name DESC, department DESC, state DESC, salary DESC, age DESC, bonus DESC
