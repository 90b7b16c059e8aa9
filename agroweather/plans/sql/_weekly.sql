-- Weekly summary in the report's own shape: means over readings, daily
-- totals rolled over 60 observed days and joined back by the week's last
-- day, cycles matched by interval, 8-week window over weekly rows.
roll AS (
  SELECT station_id, day, sum(thermal_ch) OVER w AS thermal_60d_ch,
         sum(rain_mm) OVER w AS rain_60d_mm, sum(energy_whm2) OVER w AS energy_60d_whm2
  FROM daily
  WINDOW w AS (PARTITION BY station_id ORDER BY day ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
),
wk AS (
  SELECT station_id, CAST(date_trunc('week', ts) AS DATE) AS week_start,
    avg(temp_c) AS temp_mean_c, min(temp_c) AS temp_min_c, max(temp_c) AS temp_max_c,
    avg(humidity_pct) AS humidity_mean_pct, avg(wind_kmh) AS wind_mean_kmh,
    max(rain_accum_mm) AS rain_daily_max_mm, avg(solar_wm2) AS solar_mean_wm2,
    coalesce(sum(rain_mm), 0) AS rain_mm, coalesce(sum(energy_whm2), 0) AS energy_whm2,
    coalesce(sum(thermal_ch), 0) AS thermal_ch, max(CAST(ts AS DATE)) AS last_day
  FROM readings
  GROUP BY station_id, CAST(date_trunc('week', ts) AS DATE)
),
flags AS (
  SELECT station_id, week_start, count(CASE WHEN is_frost THEN 1 END) AS frost_days,
         count(CASE WHEN is_sunny THEN 1 END) AS sunny_days
  FROM daily GROUP BY station_id, week_start
),
weekly AS (
  SELECT wk.station_id, wk.week_start, c.cycle, wk.temp_mean_c, wk.temp_min_c, wk.temp_max_c,
    wk.humidity_mean_pct, wk.wind_mean_kmh, wk.rain_daily_max_mm, wk.solar_mean_wm2, wk.rain_mm,
    r.rain_60d_mm, wk.energy_whm2, r.energy_60d_whm2, wk.thermal_ch,
    sum(wk.thermal_ch) OVER (PARTITION BY wk.station_id ORDER BY wk.week_start
                             ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS thermal_8w_ch,
    CAST(f.frost_days AS BIGINT) AS frost_days, CAST(f.sunny_days AS BIGINT) AS sunny_days
  FROM wk
  LEFT JOIN cycles c ON c.station_id = wk.station_id
       AND wk.week_start >= c.cycle_start AND wk.week_start < c.cycle_start + 364
  JOIN roll r ON r.station_id = wk.station_id AND r.day = wk.last_day
  JOIN flags f ON f.station_id = wk.station_id AND f.week_start = wk.week_start
)
