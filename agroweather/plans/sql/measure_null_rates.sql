, m AS (
  SELECT station_id, CAST(date_trunc('month', ts) AS DATE) AS month, 'temp_c' AS measure, temp_c IS NULL AS n FROM readings
  UNION ALL SELECT station_id, CAST(date_trunc('month', ts) AS DATE), 'humidity_pct', humidity_pct IS NULL FROM readings
  UNION ALL SELECT station_id, CAST(date_trunc('month', ts) AS DATE), 'rain_accum_mm', rain_accum_mm IS NULL FROM readings
  UNION ALL SELECT station_id, CAST(date_trunc('month', ts) AS DATE), 'rain_mm', rain_mm IS NULL FROM readings
  UNION ALL SELECT station_id, CAST(date_trunc('month', ts) AS DATE), 'solar_wm2', solar_wm2 IS NULL FROM readings
  UNION ALL SELECT station_id, CAST(date_trunc('month', ts) AS DATE), 'energy_whm2', energy_whm2 IS NULL FROM readings
  UNION ALL SELECT station_id, CAST(date_trunc('month', ts) AS DATE), 'wind_kmh', wind_kmh IS NULL FROM readings
)
SELECT station_id, month, measure, count(*) AS readings, count(CASE WHEN n THEN 1 END) AS nulls,
       count(CASE WHEN n THEN 1 END) / count(*) AS null_share
FROM m GROUP BY 1, 2, 3
