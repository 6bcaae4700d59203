SELECT emp_id, work_date, clock_in, minutes_worked
FROM timesheets
WHERE emp_id IS NOT NULL AND work_date IS NOT NULL
QUALIFY log_order = max(log_order) OVER (PARTITION BY emp_id, work_date)
