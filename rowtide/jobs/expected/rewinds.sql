SELECT
    consumer_group,
    partition_id,
    committed_at,
    lag(max(next_offset)) OVER (PARTITION BY consumer_group, partition_id ORDER BY committed_at)
        AS from_offset,
    max(next_offset) AS to_offset
FROM offset_commits
GROUP BY consumer_group, partition_id, committed_at
QUALIFY to_offset < from_offset
