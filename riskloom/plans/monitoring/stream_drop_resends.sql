SELECT msg_partition, msg_offset, msg_time, decode(m.msg_key) AS msg_key
FROM txn_messages m
WINDOW copies AS (PARTITION BY m.msg_key, msg_value ORDER BY msg_time, msg_partition, msg_offset)
QUALIFY coalesce(msg_time > lag(msg_time) OVER copies + INTERVAL 10 MINUTE, true)
