, n AS (SELECT source_file, count(*) AS rows_landed FROM readings_raw GROUP BY source_file)
SELECT CAST(u.loaded_at AS DATE) AS load_date, count(*) AS files, sum(u.file_bytes) AS bytes,
       CAST(coalesce(sum(n.rows_landed), 0) AS BIGINT) AS rows_landed, count(DISTINCT u.station_id) AS stations
FROM upload_files u LEFT JOIN n USING (source_file)
GROUP BY 1
