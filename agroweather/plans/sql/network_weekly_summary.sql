, nd AS (
  SELECT CAST(ts AS DATE) AS day, coalesce(sum(rain_mm), 0) AS rain_mm, coalesce(sum(energy_whm2), 0) AS energy_whm2,
         coalesce(min(temp_c) < 4, false) AS is_frost, coalesce(max(solar_wm2) > 0, false) AS is_sunny
  FROM readings GROUP BY CAST(ts AS DATE)
),
nroll AS (
  SELECT day, sum(rain_mm) OVER w AS rain_60d_mm, sum(energy_whm2) OVER w AS energy_60d_whm2
  FROM nd WINDOW w AS (ORDER BY day ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
),
ncycles AS (
  SELECT y AS cycle_year, row_number() OVER (ORDER BY y) AS cycle,
         make_date(y, 7, 18) + CAST((8 - isodow(make_date(y, 7, 18))) % 7 AS INTEGER) AS cycle_start
  FROM (SELECT DISTINCT CAST(year(ts) AS INTEGER) AS y FROM readings)
),
nwk AS (
  SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, avg(temp_c) AS temp_mean_c,
         min(temp_c) AS temp_min_c, max(temp_c) AS temp_max_c, coalesce(sum(rain_mm), 0) AS rain_mm,
         coalesce(sum(energy_whm2), 0) AS energy_whm2, coalesce(sum(thermal_ch), 0) AS thermal_ch,
         max(CAST(ts AS DATE)) AS last_day
  FROM readings GROUP BY 1
),
nflags AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, count(CASE WHEN is_frost THEN 1 END) AS frost_days,
         count(CASE WHEN is_sunny THEN 1 END) AS sunny_days
  FROM nd GROUP BY 1
)
SELECT w.week_start, c.cycle, w.temp_mean_c, w.temp_min_c, w.temp_max_c, w.rain_mm, r.rain_60d_mm,
       w.energy_whm2, r.energy_60d_whm2, w.thermal_ch,
       sum(w.thermal_ch) OVER (ORDER BY w.week_start ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS thermal_8w_ch,
       CAST(f.frost_days AS BIGINT) AS frost_days, CAST(f.sunny_days AS BIGINT) AS sunny_days
FROM nwk w
LEFT JOIN ncycles c ON w.week_start >= c.cycle_start AND w.week_start < c.cycle_start + 364
JOIN nroll r ON r.day = w.last_day
JOIN nflags f ON f.week_start = w.week_start
