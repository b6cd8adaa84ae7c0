-- uses: message_bodies
SELECT topic, msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS missing_messages, lag(msg_timestamp) OVER in_order AS time_before,
       msg_timestamp AS time_after
FROM message_bodies
WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_messages > 0
