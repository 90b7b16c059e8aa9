, m AS (
  SELECT station_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS readings,
         avg(temp_c) AS temp_mean_c, min(temp_c) AS temp_min_c, max(temp_c) AS temp_max_c,
         coalesce(sum(rain_mm), 0) AS rain_mm, coalesce(sum(energy_whm2), 0) AS energy_whm2,
         coalesce(sum(thermal_ch), 0) AS thermal_ch
  FROM readings GROUP BY 1, 2
),
md AS (
  SELECT station_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days_observed,
         count(CASE WHEN is_frost THEN 1 END) AS frost_days, count(CASE WHEN is_sunny THEN 1 END) AS sunny_days
  FROM daily GROUP BY 1, 2
)
SELECT m.station_id, m.month, CAST(md.days_observed AS BIGINT) AS days_observed, m.readings, m.temp_mean_c,
       m.temp_min_c, m.temp_max_c, m.rain_mm, m.energy_whm2, m.thermal_ch,
       CAST(md.frost_days AS BIGINT) AS frost_days, CAST(md.sunny_days AS BIGINT) AS sunny_days
FROM m JOIN md USING (station_id, month)
