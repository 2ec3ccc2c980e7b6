-- Typed readings: ids trimmed, all-digit ids without leading zeros, rows
-- without id or time dropped, repeated rows merged with their count.
WITH trimmed AS (
  SELECT regexp_replace(sensor_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS sid,
         "timestamp", temperature, humidity
  FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT CASE WHEN regexp_full_match(sid, '[0-9]+') THEN coalesce(nullif(ltrim(sid, '0'), ''), '0') ELSE sid END AS sensor_id,
       "timestamp", temperature, humidity,
       count(*) AS n_copies
FROM trimmed
GROUP BY 1, 2, 3, 4
