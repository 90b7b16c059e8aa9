SELECT station_id, day, thermal_60d_ch, rain_60d_mm, energy_60d_whm2 FROM roll
