FROM employees
UNION ALL
SELECT
    emp_id,
    trim(employee_name, ' '),
    trim(department, ' '),
    upper(trim(state, ' ')),
    salary,
    age,
    bonus,
    ts
FROM records ANTI JOIN employees USING (emp_id)
WHERE emp_id IS NOT NULL
QUALIFY log_order = min(log_order) OVER (PARTITION BY emp_id)
