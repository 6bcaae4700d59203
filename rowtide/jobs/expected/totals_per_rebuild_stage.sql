SELECT
    'loaded' AS stage,
    true AS table_exists,
    count(*) AS row_count,
    coalesce(sum(salary), 0)::BIGINT AS salary_total
FROM employees
UNION ALL
VALUES ('dropped', false, NULL, NULL), ('recreated', true, 0, 0)
UNION ALL
SELECT 'rebuilt', true, count(*), coalesce(sum(salary), 0)::BIGINT
FROM (FROM last_records UNION ALL FROM records WHERE emp_id IS NULL)
