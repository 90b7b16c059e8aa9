-- Growing degree-hours: hourly mean temperature clipped to 10..30 °C.
, h AS (
  SELECT station_id, CAST(date_trunc('week', ts) AS DATE) AS week_start, date_trunc('hour', ts) AS hour,
         avg(temp_c) FILTER (WHERE temp_c BETWEEN -40 AND 55) AS t
  FROM readings GROUP BY ALL
)
SELECT station_id, week_start, count(t) AS hours,
       CAST(coalesce(sum(CASE WHEN t < 10 THEN 0 WHEN t > 30 THEN 20 ELSE t - 10 END), 0) AS DOUBLE) AS capped_ch
FROM h GROUP BY ALL
