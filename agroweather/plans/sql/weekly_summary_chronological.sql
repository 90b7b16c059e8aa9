SELECT station_id, week_start,
       row_number() OVER (PARTITION BY station_id ORDER BY week_start) AS position,
       temp_mean_c, rain_60d_mm, thermal_8w_ch
FROM weekly
