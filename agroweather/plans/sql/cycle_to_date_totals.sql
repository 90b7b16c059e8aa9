, wc AS (
  SELECT w.station_id, w.week_start, c.cycle, CAST((w.week_start - c.cycle_start) // 7 + 1 AS INTEGER) AS cycle_week,
         w.rain_mm, w.energy_whm2, w.thermal_ch, w.frost_days
  FROM weekly w JOIN cycles c ON c.station_id = w.station_id
       AND w.week_start >= c.cycle_start AND w.week_start < c.cycle_start + 364
)
SELECT station_id, cycle, cycle_week, week_start,
       sum(rain_mm) OVER w AS rain_to_date_mm, sum(energy_whm2) OVER w AS energy_to_date_whm2,
       sum(thermal_ch) OVER w AS thermal_to_date_ch, CAST(sum(frost_days) OVER w AS BIGINT) AS frost_days_to_date
FROM wc
WINDOW w AS (PARTITION BY station_id, cycle ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
