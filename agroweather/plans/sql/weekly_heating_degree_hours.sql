, hw AS (
  SELECT station_id, CAST(date_trunc('week', ts) AS DATE) AS week_start,
         coalesce(sum(CASE WHEN temp_c < 10 THEN (10 - temp_c) * 0.25 WHEN temp_c >= 10 THEN 0.0 END), 0) AS heating_ch,
         coalesce(sum((10 - temp_c) * 0.25), 0) AS deficit_ch
  FROM readings GROUP BY 1, 2
)
SELECT station_id, week_start, heating_ch, deficit_ch,
       sum(heating_ch) OVER (PARTITION BY station_id ORDER BY week_start ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS heating_8w_ch
FROM hw
