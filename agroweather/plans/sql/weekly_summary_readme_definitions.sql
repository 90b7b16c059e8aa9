, hd AS (
  SELECT station_id, CAST(ts AS DATE) AS day,
         coalesce(sum(CASE WHEN temp_c < 10 THEN (10 - temp_c) * 0.25 WHEN temp_c >= 10 THEN 0.0 END), 0) AS heating_ch
  FROM readings GROUP BY 1, 2
),
cal AS (
  SELECT d.station_id, d.day, sum(p.heating_ch) AS heating_60d_ch, sum(q.rain_mm) AS rain_60d_mm,
         sum(q.energy_whm2) AS energy_60d_whm2
  FROM hd d
  JOIN hd p ON p.station_id = d.station_id AND p.day BETWEEN d.day - 59 AND d.day
  JOIN daily q ON q.station_id = p.station_id AND q.day = p.day
  GROUP BY 1, 2
),
hw AS (
  SELECT station_id, CAST(date_trunc('week', day) AS DATE) AS week_start, sum(heating_ch) AS heating_ch,
         max(day) AS last_day
  FROM hd GROUP BY 1, 2
)
SELECT hw.station_id, hw.week_start, a.cycle_year,
       CASE WHEN c.cycle IS NOT NULL THEN CAST((hw.week_start - a.cycle_start) // 7 + 1 AS INTEGER) END AS cycle_week,
       hw.heating_ch, cal.heating_60d_ch, cal.rain_60d_mm, cal.energy_60d_whm2
FROM hw
JOIN cal ON cal.station_id = hw.station_id AND cal.day = hw.last_day
LEFT JOIN allcycles a ON hw.week_start >= a.cycle_start AND hw.week_start < a.cycle_start + 364
LEFT JOIN cycles c ON c.station_id = hw.station_id AND c.cycle_year = a.cycle_year
