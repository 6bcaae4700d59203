SELECT
    * EXCLUDE (log_order, skills, allowances),
    len(skills)::INT AS skill_count,
    cardinality(allowances)::INT AS allowance_count
FROM profiles
