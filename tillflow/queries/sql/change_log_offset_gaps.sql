SELECT topic, topic_partition, lag(topic_offset) OVER offsets + 1 AS first_missing_offset,
    topic_offset - 1 AS last_missing_offset, topic_offset - lag(topic_offset) OVER offsets - 1 AS missing_messages,
    lag(arrival) OVER offsets AS arrived_before, arrival AS arrived_after
FROM (SELECT DISTINCT topic, topic_partition, topic_offset, timezone('UTC', arrived_at) AS arrival FROM change_log)
WINDOW offsets AS (PARTITION BY topic, topic_partition ORDER BY topic_offset)
QUALIFY missing_messages > 0
