WITH patches AS (
    SELECT emp_id, arg_max(COLUMNS(* EXCLUDE (emp_id, log_order)), log_order)
    FROM (SELECT record.*, log_order FROM records WHERE emp_id IS NOT NULL)
    GROUP BY emp_id
)
SELECT
    emp_id,
    coalesce(s.employee_name, t.employee_name) AS employee_name,
    coalesce(s.department, t.department) AS department,
    coalesce(s.state, t.state) AS state,
    coalesce(s.salary, t.salary) AS salary,
    coalesce(s.age, t.age) AS age,
    coalesce(s.bonus, t.bonus) AS bonus,
    coalesce(s.ts, t.ts) AS ts
FROM employees AS t FULL JOIN patches AS s USING (emp_id)
