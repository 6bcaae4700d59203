SELECT * FROM employee_extract
