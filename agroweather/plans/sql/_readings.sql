-- Typed readings: one per distinct (source_file, row_no) of first uploads,
-- with a readable time; measures cleaned as text, unit removed exactly,
-- commas to dots, Unicode white space trimmed, number pattern, finite.
landed AS (
  SELECT DISTINCT ON (source_file, row_no)
         station_id, source_file, row_no, loaded_at, fecha, temperature, humidity,
         precip_accum, precip_rate, solar_radiation, wind_speed
  FROM readings_raw
  WHERE NOT suffix(source_file, ' (1).xlsx')
),
trimmed AS (
  SELECT station_id, source_file, row_no, loaded_at,
    regexp_replace(fecha, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS f,
    regexp_replace(replace(replace(temperature, '°C', ''), ',', '.'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS t_temp,
    regexp_replace(replace(replace(humidity, '%', ''), ',', '.'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS t_hum,
    regexp_replace(replace(replace(precip_accum, 'mm', ''), ',', '.'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS t_acc,
    regexp_replace(replace(replace(solar_radiation, 'w/m²', ''), ',', '.'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS t_sol,
    regexp_replace(replace(replace(wind_speed, 'km/h', ''), ',', '.'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS t_wind,
    regexp_replace(replace(replace(precip_rate, 'mm', ''), ',', '.'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS t_rate,
    regexp_replace(replace(replace(solar_radiation, 'W/m²', ''), ',', '.'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS t_irr
  FROM landed
),
parsed AS (
  SELECT station_id, source_file, row_no, loaded_at,
    CASE WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})')
         THEN TRY_CAST(replace(f, 'T', ' ') AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(t_temp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_temp AS DOUBLE) END AS v_temp,
    CASE WHEN regexp_full_match(t_hum, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_hum AS DOUBLE) END AS v_hum,
    CASE WHEN regexp_full_match(t_acc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_acc AS DOUBLE) END AS v_acc,
    CASE WHEN regexp_full_match(t_sol, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_sol AS DOUBLE) END AS v_sol,
    CASE WHEN regexp_full_match(t_wind, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_wind AS DOUBLE) END AS v_wind,
    CASE WHEN regexp_full_match(t_rate, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_rate AS DOUBLE) END AS v_rate,
    CASE WHEN regexp_full_match(t_irr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_irr AS DOUBLE) END AS v_irr
  FROM trimmed
),
readings AS (
  SELECT station_id, source_file, row_no, loaded_at, ts,
    CASE WHEN isfinite(v_temp) THEN v_temp END AS temp_c,
    CASE WHEN isfinite(v_hum) THEN v_hum END AS humidity_pct,
    CASE WHEN isfinite(v_acc) THEN v_acc END AS rain_accum_mm,
    CASE WHEN isfinite(v_sol) THEN v_sol END AS solar_wm2,
    CASE WHEN isfinite(v_wind) THEN v_wind END AS wind_kmh,
    CASE WHEN isfinite(v_rate) THEN v_rate END * 0.25 AS rain_mm,
    CASE WHEN isfinite(v_irr) THEN v_irr END * 0.25 AS energy_whm2,
    (CASE WHEN isfinite(v_temp) THEN v_temp END - 10) * 0.25 AS thermal_ch
  FROM parsed
  WHERE ts IS NOT NULL
),
daily AS (
  SELECT station_id, CAST(ts AS DATE) AS day, CAST(date_trunc('week', ts) AS DATE) AS week_start,
    count(*) AS readings,
    min(temp_c) AS temp_min_c, max(temp_c) AS temp_max_c, avg(temp_c) AS temp_mean_c,
    avg(humidity_pct) AS humidity_mean_pct, avg(wind_kmh) AS wind_mean_kmh,
    max(rain_accum_mm) AS rain_accum_max_mm, max(solar_wm2) AS solar_max_wm2,
    coalesce(sum(rain_mm), 0) AS rain_mm, coalesce(sum(energy_whm2), 0) AS energy_whm2,
    coalesce(sum(thermal_ch), 0) AS thermal_ch,
    coalesce(min(temp_c) < 4, false) AS is_frost, coalesce(max(solar_wm2) > 0, false) AS is_sunny
  FROM readings
  GROUP BY station_id, CAST(ts AS DATE), CAST(date_trunc('week', ts) AS DATE)
),
cycles AS (
  SELECT station_id, y AS cycle_year, row_number() OVER (PARTITION BY station_id ORDER BY y) AS cycle,
         make_date(y, 7, 18) + CAST((8 - isodow(make_date(y, 7, 18))) % 7 AS INTEGER) AS cycle_start
  FROM (SELECT DISTINCT station_id, CAST(year(ts) AS INTEGER) AS y FROM readings)
)
,
allcycles AS (
  SELECT CAST(y AS INTEGER) AS cycle_year,
         make_date(y, 7, 18) + CAST((8 - isodow(make_date(y, 7, 18))) % 7 AS INTEGER) AS cycle_start
  FROM range(1900, 2101) t(y)
)
