-- Weekly solar, rain and energy with unit text removed regardless of case;
-- the rate cell loses 'mm/hr' before 'mm'.  Readings (time, copies) as in
-- the strict report; only these two cells are cleaned again.
, lenient_text AS (
  SELECT r.station_id, r.ts,
    regexp_replace(replace(regexp_replace(l.solar_radiation, 'w/m²', '', 'gi'), ',', '.'),
                   '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS t_sol,
    regexp_replace(replace(regexp_replace(regexp_replace(l.precip_rate, 'mm/hr', '', 'gi'), 'mm', '', 'gi'), ',', '.'),
                   '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS t_rate
  FROM readings r JOIN landed l ON l.source_file = r.source_file AND l.row_no = r.row_no
),
lenient_values AS (
  SELECT station_id, ts,
    CASE WHEN regexp_full_match(t_sol, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_sol AS DOUBLE) END AS v_sol,
    CASE WHEN regexp_full_match(t_rate, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_rate AS DOUBLE) END AS v_rate
  FROM lenient_text
),
lenient AS (
  SELECT station_id, ts,
    CASE WHEN isfinite(v_sol) THEN v_sol END AS solar_wm2,
    CASE WHEN isfinite(v_rate) THEN v_rate END * 0.25 AS rain_mm,
    CASE WHEN isfinite(v_sol) THEN v_sol END * 0.25 AS energy_whm2
  FROM lenient_values
),
lenient_daily AS (
  SELECT station_id, CAST(ts AS DATE) AS day,
    coalesce(sum(rain_mm), 0) AS rain_mm, coalesce(sum(energy_whm2), 0) AS energy_whm2,
    coalesce(max(solar_wm2) > 0, false) AS is_sunny
  FROM lenient GROUP BY 1, 2
),
lenient_roll AS (
  SELECT station_id, day, sum(rain_mm) OVER w AS rain_60d_mm, sum(energy_whm2) OVER w AS energy_60d_whm2
  FROM lenient_daily
  WINDOW w AS (PARTITION BY station_id ORDER BY day ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
),
lenient_week AS (
  SELECT station_id, CAST(date_trunc('week', ts) AS DATE) AS week_start,
    avg(solar_wm2) AS solar_mean_wm2, coalesce(sum(rain_mm), 0) AS rain_mm,
    coalesce(sum(energy_whm2), 0) AS energy_whm2, max(CAST(ts AS DATE)) AS last_day
  FROM lenient GROUP BY 1, 2
),
lenient_sunny AS (
  SELECT station_id, CAST(date_trunc('week', day) AS DATE) AS week_start,
    count(CASE WHEN is_sunny THEN 1 END) AS sunny_days
  FROM lenient_daily GROUP BY 1, 2
)
SELECT w.station_id, w.week_start, w.solar_mean_wm2, w.rain_mm, r.rain_60d_mm, w.energy_whm2,
       r.energy_60d_whm2, CAST(s.sunny_days AS BIGINT) AS sunny_days
FROM lenient_week w
JOIN lenient_roll r ON r.station_id = w.station_id AND r.day = w.last_day
JOIN lenient_sunny s ON s.station_id = w.station_id AND s.week_start = w.week_start
