-- Alerts of the events table whose windows a 10 s watermark has closed:
-- window end at or before the greatest event time (milliseconds) minus 10 s.
-- Means are computed in integer micro-units so that rounding is exact:
-- (2 * sum + n * 100000) // (2 * n * 100000) rounds half up at one decimal,
-- which is half away from zero because values and times are non-negative here.
WITH readings AS (
  SELECT epoch_us(ts) AS us,
         CAST(CAST(value AS DECIMAL(18, 6)) * 1000000 AS BIGINT) AS t_micro,
         CASE WHEN json_type(props, '$.k') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
              THEN CAST(CAST(json_extract_string(props, '$.k') AS DECIMAL(18, 6)) * 1000000 AS BIGINT)
         END AS h_micro
  FROM events
  WHERE ts IS NOT NULL
), windows AS (
  SELECT (us - ((us % 30000000) + 30000000) % 30000000) - i * 30000000 AS start_us,
         CASE WHEN count(t_micro) > 0 THEN
           CAST((2 * sum(t_micro) + count(t_micro) * 100000) // (2 * count(t_micro) * 100000) AS DOUBLE) / 10
         END AS t_avg,
         CASE WHEN count(h_micro) > 0 THEN
           CAST((2 * sum(h_micro) + count(h_micro) * 100000) // (2 * count(h_micro) * 100000) AS DOUBLE) / 10
         END AS h_avg
  FROM readings, range(2) AS hop(i)
  GROUP BY 1
), rules(h_lo, h_hi, t_lo, t_hi, code, message) AS (
  VALUES (0, 40, NULL, NULL, '101', 'It''s too dry'),
         (60, 100, NULL, NULL, '102', 'It''s too wet'),
         (NULL, NULL, -300, 30, '103', 'It''s too cold'),
         (NULL, NULL, 40, 300, '104', 'It''s too hot')
)
SELECT make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + 60000000) AS window_end,
       t_avg, h_avg, code, message
FROM windows JOIN rules
  ON (h_lo IS NULL OR h_avg >= h_lo) AND (h_hi IS NULL OR h_avg <= h_hi)
 AND (t_lo IS NULL OR t_avg >= t_lo) AND (t_hi IS NULL OR t_avg <= t_hi)
WHERE start_us + 60000000 <= (SELECT (epoch_us(max(ts)) // 1000) * 1000 - 10000000 FROM events)
