, t AS (
  SELECT fecha, count(*) AS rows,
         regexp_replace(fecha, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS f
  FROM readings_raw WHERE fecha IS NOT NULL GROUP BY fecha
)
SELECT fecha,
       CASE WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})')
            THEN TRY_CAST(replace(f, 'T', ' ') AS TIMESTAMP) END AS ts,
       rows
FROM t
