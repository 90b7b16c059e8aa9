SELECT station_id, week_start, rain_60d_mm, energy_60d_whm2, thermal_8w_ch FROM weekly
