-- The landed readings topic with landing replays (rows repeating a msg_id) removed.
SELECT DISTINCT ON (msg_id) *
FROM sensor_messages
