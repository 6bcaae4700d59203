SELECT
    department,
    state,
    count(*) AS headcount,
    coalesce(sum(salary), 0)::BIGINT AS salary_total,
    coalesce(sum(bonus), 0)::BIGINT AS bonus_total
FROM last_records
GROUP BY department, state
