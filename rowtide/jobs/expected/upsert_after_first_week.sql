SELECT record.* FROM last_records WHERE NOT in_first_week
UNION ALL
SELECT record.* FROM records WHERE NOT in_first_week AND emp_id IS NULL
