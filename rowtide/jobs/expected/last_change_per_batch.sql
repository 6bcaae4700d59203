SELECT *, if(emp_id IS NULL, 0, count(*) OVER same_id - 1) AS superseded_rows
FROM staged_changes
WINDOW same_id AS (PARTITION BY batch_id, emp_id)
QUALIFY emp_id IS NULL OR row_number() OVER (same_id ORDER BY change_id DESC) = 1
