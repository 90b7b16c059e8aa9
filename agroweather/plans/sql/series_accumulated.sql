SELECT station_id, week_start, 'rain' AS metric, rain_60d_mm AS value FROM weekly
UNION ALL SELECT station_id, week_start, 'energy', energy_60d_whm2 FROM weekly
UNION ALL SELECT station_id, week_start, 'thermal', thermal_8w_ch FROM weekly
