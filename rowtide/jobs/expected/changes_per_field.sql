WITH fields AS (
    SELECT
        emp_id,
        log_order,
        unnest(['employee_name', 'department', 'state', 'salary', 'age', 'bonus', 'ts'])
            AS field_name,
        unnest([employee_name, department, state] || [salary, age, bonus, ts]::VARCHAR[]) AS new
    FROM records
    WHERE emp_id IS NOT NULL
),
updates AS (
    SELECT *, lag(new) OVER history AS old
    FROM fields
    WINDOW history AS (PARTITION BY emp_id, field_name ORDER BY log_order)
    QUALIFY row_number() OVER history > 1
)
SELECT
    field_name,
    count(*) FILTER (old IS NOT DISTINCT FROM new) AS same,
    count(new) FILTER (old IS NULL) AS filled,
    count(*) FILTER (old != new) AS changed,
    count(old) FILTER (new IS NULL) AS wiped
FROM updates
GROUP BY field_name
