SELECT
    partition_id,
    msg_offset,
    'skills' AS collection,
    unnest(range(len(skills)))::VARCHAR AS entry_key,
    emp_id,
    unnest(skills) AS skill,
    NULL::INT AS amount
FROM profiles
UNION ALL
SELECT partition_id, msg_offset, 'allowances', entry.key, emp_id, NULL, entry.value
FROM (SELECT *, unnest(map_entries(allowances)) AS entry FROM profiles)
