SELECT
    column_name,
    count(*) - count(valid) AS null_rows,
    count(*) FILTER (valid) AS valid_rows,
    count(*) FILTER (NOT valid) AS invalid_rows
FROM (
    SELECT unnest(['department', 'state', 'salary', 'age', 'bonus']) AS column_name, unnest([
        department IN ('IT', 'HR', 'Sales', 'Marketing'),
        state IN ('CA', 'NY', 'TX', 'FL', 'IL', 'RJ'),
        salary BETWEEN 10000 AND 150000,
        age BETWEEN 18 AND 60,
        bonus BETWEEN 0 AND 100000
    ]) AS valid
    FROM employees
)
GROUP BY column_name
