, t AS (
  SELECT source_file, regexp_replace(fecha, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS f FROM readings_raw
),
p AS (
  SELECT source_file, count(*) AS rows_landed,
         min(CASE WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})')
                  THEN TRY_CAST(replace(f, 'T', ' ') AS TIMESTAMP) END) AS first_ts,
         max(CASE WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})')
                  THEN TRY_CAST(replace(f, 'T', ' ') AS TIMESTAMP) END) AS last_ts
  FROM t GROUP BY source_file
)
SELECT u.source_file, u.station_id, u.loaded_at, p.first_ts, p.last_ts, coalesce(p.rows_landed, 0) AS rows_landed,
       (epoch(u.loaded_at) - epoch(p.last_ts)) / 3600.0 AS delay_hours,
       coalesce((epoch(u.loaded_at) - epoch(p.last_ts)) / 3600.0 > 720, false) AS is_backfill
FROM upload_files u LEFT JOIN p USING (source_file)
