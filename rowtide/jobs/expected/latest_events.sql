SELECT DISTINCT ON (user_id) user_id, event_id, ts, event_type, value, props
FROM events
WHERE user_id IS NOT NULL
ORDER BY ts DESC, event_id DESC, event_type DESC, value DESC, props DESC
