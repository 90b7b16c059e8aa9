SELECT station_id, week_start, strftime(week_start, '%Y-%m-%d') AS week_label, chart, metric, value
FROM (
  SELECT station_id, week_start, 'climate' AS chart, 'temp_mean_c' AS metric, temp_mean_c AS value FROM weekly
  UNION ALL SELECT station_id, week_start, 'climate', 'humidity_mean_pct', humidity_mean_pct FROM weekly
  UNION ALL SELECT station_id, week_start, 'climate', 'wind_mean_kmh', wind_mean_kmh FROM weekly
  UNION ALL SELECT station_id, week_start, 'solar', 'solar_mean_wm2', solar_mean_wm2 FROM weekly
  UNION ALL SELECT station_id, week_start, 'frost', 'frost_days', CAST(frost_days AS DOUBLE) FROM weekly
)
