-- The valid, distinct rules with numeric bounds; -999, blank or null means no bound.
WITH trimmed AS (
  SELECT id, code, message,
         humidity_min AS raw_h_lo, humidity_max AS raw_h_hi,
         temperature_min AS raw_t_lo, temperature_max AS raw_t_hi,
         regexp_replace(humidity_min, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS h_lo,
         regexp_replace(humidity_max, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS h_hi,
         regexp_replace(temperature_min, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t_lo,
         regexp_replace(temperature_max, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t_hi
  FROM alert_rules
), parsed AS (
  SELECT *,
         NULLIF(CASE WHEN regexp_full_match(h_lo, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(h_lo AS DOUBLE) END, -999) AS v_h_lo,
         NULLIF(CASE WHEN regexp_full_match(h_hi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(h_hi AS DOUBLE) END, -999) AS v_h_hi,
         NULLIF(CASE WHEN regexp_full_match(t_lo, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(t_lo AS DOUBLE) END, -999) AS v_t_lo,
         NULLIF(CASE WHEN regexp_full_match(t_hi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(t_hi AS DOUBLE) END, -999) AS v_t_hi,
         (h_lo <> '' AND NOT regexp_full_match(h_lo, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
      OR (h_hi <> '' AND NOT regexp_full_match(h_hi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
      OR (t_lo <> '' AND NOT regexp_full_match(t_lo, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
      OR (t_hi <> '' AND NOT regexp_full_match(t_hi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_number
  FROM trimmed
), checked AS (
  SELECT *,
         CASE WHEN coalesce(bad_number, false) THEN 'bad_number'
              WHEN coalesce(v_h_lo > v_h_hi, false) OR coalesce(v_t_lo > v_t_hi, false) THEN 'min_above_max'
         END AS reason
  FROM parsed
)
SELECT DISTINCT id, v_h_lo AS humidity_min, v_h_hi AS humidity_max,
       v_t_lo AS temperature_min, v_t_hi AS temperature_max,
       CAST(code AS VARCHAR) AS code, message
FROM checked
WHERE reason IS NULL
