SELECT d.station_id, d.day, sum(p.thermal_ch) AS thermal_60d_ch, sum(p.rain_mm) AS rain_60d_mm,
       sum(p.energy_whm2) AS energy_60d_whm2
FROM daily d JOIN daily p ON p.station_id = d.station_id AND p.day BETWEEN d.day - 59 AND d.day
GROUP BY d.station_id, d.day
