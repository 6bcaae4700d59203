SELECT
    date_trunc('minute', msg_time) AS minute_start,
    count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    count(*) > 10000 AS over_limit
FROM employee_messages
GROUP BY minute_start
