SELECT station_id, source_file, row_no, ts, temp_c, humidity_pct, rain_accum_mm, solar_wm2, wind_kmh,
       rain_mm, energy_whm2, thermal_ch
FROM readings
