WITH runs AS (SELECT unnest([1, 2, 3]) AS run_no),
applied AS (
    SELECT run_no, emp_id, salary
    FROM runs JOIN records ON in_first_week OR run_no > 1
    QUALIFY emp_id IS NULL OR log_order = max(log_order) OVER (PARTITION BY run_no, emp_id)
),
stored AS (
    SELECT applied.* FROM applied LEFT JOIN employees USING (emp_id)
    UNION ALL
    FROM (SELECT unnest([1, 2, 3]) AS run_no, emp_id, salary FROM employees)
    ANTI JOIN applied USING (run_no, emp_id)
)
SELECT
    runs.run_no,
    (SELECT count(*) FROM records WHERE if(in_first_week, 1, 2) = runs.run_no) AS messages_read,
    count(stored.run_no) AS table_rows,
    count(stored.run_no) - count(emp_id) AS keyless_rows,
    coalesce(sum(salary), 0)::BIGINT AS salary_total
FROM runs LEFT JOIN stored USING (run_no)
GROUP BY runs.run_no
