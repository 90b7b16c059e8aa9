SELECT station_id, ts, count(*) AS copies,
       count(DISTINCT (temp_c, humidity_pct, rain_accum_mm, solar_wm2, wind_kmh, rain_mm, energy_whm2)) = 1 AS same_values
FROM readings GROUP BY station_id, ts HAVING count(*) >= 2
