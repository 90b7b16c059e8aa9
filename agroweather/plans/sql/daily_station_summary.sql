SELECT station_id, day, week_start, readings, temp_min_c, temp_max_c, temp_mean_c, humidity_mean_pct,
       wind_mean_kmh, rain_accum_max_mm, solar_max_wm2, rain_mm, energy_whm2, thermal_ch, is_frost, is_sunny
FROM daily
