WITH known AS (SELECT column_name AS name FROM (DESCRIBE employees))
SELECT
    field_name,
    count(*) AS messages,
    min(msg_time) AS first_seen,
    max(msg_time) AS last_seen,
    known.name AS resembles
FROM payload_members
LEFT JOIN known
    ON name = translate(field_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE is_employee_log AND field_name IS DISTINCT FROM name
GROUP BY field_name, name
