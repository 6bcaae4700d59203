-- Replace the whole profile of a known employee, and insert all other records.
SELECT
    CASE
        WHEN t.emp_id IS NULL THEN 'insert'
        WHEN s.emp_id IS NULL THEN 'keep'
        ELSE 'update'
    END AS merge_action,
    coalesce(t.emp_id, s.emp_id) AS emp_id,
    if(merge_action = 'keep', t.active, s.active) AS active,
    if(merge_action = 'keep', t.fte, s.fte) AS fte,
    if(merge_action = 'keep', t.rating, s.rating) AS rating,
    if(merge_action = 'keep', t.badge, s.badge) AS badge,
    if(merge_action = 'keep', t.hired_on, s.hired_on) AS hired_on,
    if(merge_action = 'keep', t.updated_at, s.updated_at) AS updated_at,
    if(merge_action = 'keep', t.address, s.address) AS address,
    if(merge_action = 'keep', t.skills, s.skills) AS skills,
    if(merge_action = 'keep', t.allowances, s.allowances) AS allowances
FROM {catalogName}.{dataBaseName}.{tableName} AS t
{outer} JOIN {source} AS s ON s.emp_id = t.emp_id
