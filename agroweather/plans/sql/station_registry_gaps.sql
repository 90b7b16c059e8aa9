, r AS (SELECT station_id, count(*) AS readings FROM readings_raw GROUP BY station_id),
f AS (SELECT station_id, count(*) AS files FROM upload_files GROUP BY station_id),
ids AS (SELECT station_id FROM r UNION SELECT station_id FROM f)
SELECT ids.station_id, 'unregistered' AS issue, CAST(NULL AS VARCHAR) AS station_code,
       coalesce(r.readings, 0) AS readings, coalesce(f.files, 0) AS files
FROM ids LEFT JOIN r USING (station_id) LEFT JOIN f USING (station_id)
WHERE ids.station_id NOT IN (SELECT station_id FROM stations)
UNION ALL
SELECT s.station_id, 'silent', s.station_code, 0, coalesce(f.files, 0)
FROM stations s LEFT JOIN f USING (station_id)
WHERE s.station_id NOT IN (SELECT station_id FROM r)
