SELECT record.* FROM last_records
UNION ALL
SELECT record.* FROM records WHERE emp_id IS NULL
