SELECT
    emp_id,
    active,
    updated_at,
    city,
    lat,
    len(skills)::INT AS skill_count,
    skills[1] AS first_skill,
    list_sum(map_values(allowances) || [0])::BIGINT AS allowance_total
FROM profiles
WHERE emp_id IS NOT NULL
QUALIFY log_order = max(log_order) OVER (PARTITION BY emp_id)
