SELECT partition_id, msg_offset, emp_id, work_date, clock_in, minutes_worked FROM timesheets
