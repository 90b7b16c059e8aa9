, y AS (
  SELECT r.station_id, a.cycle_year, CAST((CAST(r.ts AS DATE) - a.cycle_start) // 7 + 1 AS INTEGER) AS cycle_week,
         avg(r.temp_c) AS temp_mean_c, coalesce(sum(r.rain_mm), 0) AS rain_mm, coalesce(sum(r.thermal_ch), 0) AS thermal_ch
  FROM readings r JOIN allcycles a ON CAST(r.ts AS DATE) >= a.cycle_start AND CAST(r.ts AS DATE) < a.cycle_start + 364
  GROUP BY 1, 2, 3
)
SELECT y.station_id, y.cycle_year, y.cycle_week, y.temp_mean_c, y.rain_mm, y.thermal_ch,
       p.temp_mean_c AS prev_temp_mean_c, p.rain_mm AS prev_rain_mm, p.thermal_ch AS prev_thermal_ch,
       y.rain_mm - p.rain_mm AS rain_change_mm, y.thermal_ch - p.thermal_ch AS thermal_change_ch
FROM y LEFT JOIN y p ON p.station_id = y.station_id AND p.cycle_week = y.cycle_week AND p.cycle_year = y.cycle_year - 1
