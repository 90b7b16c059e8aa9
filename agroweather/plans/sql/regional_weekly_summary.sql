SELECT s.region_code, w.week_start, count(*) AS stations, avg(w.temp_mean_c) AS temp_mean_c,
       min(w.temp_min_c) AS temp_min_c, avg(w.rain_mm) AS rain_mm_mean,
       count(CASE WHEN w.frost_days > 0 THEN 1 END) AS frost_stations
FROM weekly w JOIN stations s ON s.station_id = w.station_id
GROUP BY s.region_code, w.week_start
