SELECT w.station_id, w.week_start, s.station_code,
       regexp_replace(s.station_name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS station_name,
       s.region_code, w.temp_mean_c, w.rain_mm, w.frost_days
FROM weekly w LEFT JOIN stations s ON s.station_id = w.station_id
