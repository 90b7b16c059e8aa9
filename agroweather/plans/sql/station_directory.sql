, span AS (SELECT station_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings FROM readings GROUP BY 1),
n AS (SELECT *, regexp_replace(station_name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS name FROM stations)
SELECT n.station_id, n.station_code, n.name, lower(n.name) AS name_key, n.region_code, span.first_ts, span.last_ts,
       coalesce(span.readings, 0) AS readings
FROM n LEFT JOIN span USING (station_id)
