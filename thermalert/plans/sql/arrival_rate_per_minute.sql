-- Delivered messages and payload bytes per UTC broker minute and partition.
WITH messages AS (
  SELECT DISTINCT ON (msg_id) msg_id, kafka_partition, epoch_us(broker_ts) AS us,
         coalesce(octet_length(value), 0) AS n_bytes
  FROM sensor_messages
)
SELECT make_timestamp(us - ((us % 60000000) + 60000000) % 60000000) AS minute_start,
       kafka_partition,
       count(*) AS n_messages,
       sum(n_bytes) AS n_bytes,
       max(n_bytes) AS max_bytes
FROM messages
GROUP BY 1, 2
