SELECT
    topic,
    partition_id,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) AS messages,
    count(*) - count(msg_key) AS unkeyed,
    count(*) - count(msg_value) AS tombstones,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM messages
GROUP BY topic, partition_id
