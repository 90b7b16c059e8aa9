, m AS (
  SELECT station_id, 'temp_c' AS measure, temp_c AS v, -40.0 AS lo, 55.0 AS hi FROM readings
  UNION ALL SELECT station_id, 'humidity_pct', humidity_pct, 0.0, 100.0 FROM readings
  UNION ALL SELECT station_id, 'rain_accum_mm', rain_accum_mm, 0.0, 500.0 FROM readings
  UNION ALL SELECT station_id, 'rain_mm', rain_mm, 0.0, 50.0 FROM readings
  UNION ALL SELECT station_id, 'solar_wm2', solar_wm2, 0.0, 1500.0 FROM readings
  UNION ALL SELECT station_id, 'wind_kmh', wind_kmh, 0.0, 250.0 FROM readings
)
SELECT station_id, measure, count(v) AS non_null, count(CASE WHEN v < lo OR v > hi THEN 1 END) AS out_of_range,
       min(v) AS min_value, max(v) AS max_value
FROM m GROUP BY station_id, measure
