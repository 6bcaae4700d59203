SELECT *
FROM employees
ANTI JOIN (FROM payloads WHERE NOT is_employee_log AND topic = 'leavers') USING (emp_id)
