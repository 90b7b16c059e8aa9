SELECT station_id, day, readings, temp_min_c, temp_max_c, rain_mm, energy_whm2, thermal_ch, solar_max_wm2 FROM daily
