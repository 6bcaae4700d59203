SELECT t.* REPLACE (
    if(s.emp_id IS NULL, t.salary, s.salary) AS salary,
    if(s.emp_id IS NULL, t.bonus, s.bonus) AS bonus,
    if(s.emp_id IS NULL, t.ts, s.ts) AS ts
)
FROM employees AS t
LEFT JOIN employee_extract AS s
    ON s.emp_id = t.emp_id AND (s.salary, s.bonus) IS DISTINCT FROM (t.salary, t.bonus)
