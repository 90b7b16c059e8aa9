, cells AS (
  SELECT DISTINCT 'temp_c' AS rule, temperature AS cell, '°C' AS unit FROM readings_raw WHERE temperature IS NOT NULL
  UNION SELECT DISTINCT 'humidity_pct', humidity, '%' FROM readings_raw WHERE humidity IS NOT NULL
  UNION SELECT DISTINCT 'rain_accum_mm', precip_accum, 'mm' FROM readings_raw WHERE precip_accum IS NOT NULL
  UNION SELECT DISTINCT 'solar_wm2', solar_radiation, 'w/m²' FROM readings_raw WHERE solar_radiation IS NOT NULL
  UNION SELECT DISTINCT 'wind_kmh', wind_speed, 'km/h' FROM readings_raw WHERE wind_speed IS NOT NULL
  UNION SELECT DISTINCT 'rain_rate', precip_rate, 'mm' FROM readings_raw WHERE precip_rate IS NOT NULL
  UNION SELECT DISTINCT 'irradiance', solar_radiation, 'W/m²' FROM readings_raw WHERE solar_radiation IS NOT NULL
),
t AS (
  SELECT rule, cell, regexp_replace(replace(replace(cell, unit, ''), ',', '.'),
         '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS s FROM cells
),
v AS (
  SELECT rule, cell, CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          THEN TRY_CAST(s AS DOUBLE) END AS value FROM t
)
SELECT rule, cell, CASE WHEN isfinite(value) THEN value END AS value FROM v
