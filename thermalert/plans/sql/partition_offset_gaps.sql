-- Offset coverage per topic partition of the landed readings topic.
SELECT topic, kafka_partition,
       count(DISTINCT kafka_offset) AS n_messages,
       min(kafka_offset) AS min_offset,
       max(kafka_offset) AS max_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing,
       min(broker_ts) AS first_broker_ts,
       max(broker_ts) AS last_broker_ts
FROM sensor_messages
GROUP BY topic, kafka_partition
