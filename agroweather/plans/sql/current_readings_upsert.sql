SELECT station_id, ts, source_file, row_no, loaded_at, temp_c, humidity_pct, rain_accum_mm, solar_wm2, wind_kmh,
       rain_mm, energy_whm2, thermal_ch
FROM readings
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY loaded_at DESC, source_file DESC, row_no DESC) = 1
