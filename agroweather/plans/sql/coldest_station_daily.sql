SELECT CAST(ts AS DATE) AS day, arg_min(station_id, (temp_c, station_id)) AS station_id, min(temp_c) AS temp_min_c,
       count(DISTINCT station_id) AS stations_reporting
FROM readings WHERE temp_c IS NOT NULL GROUP BY 1
