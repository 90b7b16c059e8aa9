, p AS (
  SELECT l.source_file, l.row_no, l.station_id, l.fecha, l.temperature, l.humidity, l.precip_accum, l.precip_rate,
         l.solar_radiation, l.wind_speed, q.ts, q.v_temp, q.v_hum, q.v_acc, q.v_rate, q.v_irr, q.v_wind
  FROM landed l JOIN parsed q USING (source_file, row_no)
)
SELECT source_file, row_no, station_id, 'fecha' AS "column", fecha AS raw_text, 'time' AS reason FROM p WHERE fecha IS NOT NULL AND ts IS NULL
UNION ALL SELECT source_file, row_no, station_id, 'temperature', temperature, 'number' FROM p WHERE temperature IS NOT NULL AND NOT coalesce(isfinite(v_temp), false)
UNION ALL SELECT source_file, row_no, station_id, 'humidity', humidity, 'number' FROM p WHERE humidity IS NOT NULL AND NOT coalesce(isfinite(v_hum), false)
UNION ALL SELECT source_file, row_no, station_id, 'precip_accum', precip_accum, 'number' FROM p WHERE precip_accum IS NOT NULL AND NOT coalesce(isfinite(v_acc), false)
UNION ALL SELECT source_file, row_no, station_id, 'precip_rate', precip_rate, 'number' FROM p WHERE precip_rate IS NOT NULL AND NOT coalesce(isfinite(v_rate), false)
UNION ALL SELECT source_file, row_no, station_id, 'solar_radiation', solar_radiation, 'number' FROM p WHERE solar_radiation IS NOT NULL AND NOT coalesce(isfinite(v_irr), false)
UNION ALL SELECT source_file, row_no, station_id, 'wind_speed', wind_speed, 'number' FROM p WHERE wind_speed IS NOT NULL AND NOT coalesce(isfinite(v_wind), false)
