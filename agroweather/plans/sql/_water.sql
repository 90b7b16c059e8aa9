-- Plausible daily temperatures and rain with Hargreaves evapotranspiration.
, wd AS (
  SELECT station_id, CAST(ts AS DATE) AS day,
         min(temp_c) FILTER (WHERE temp_c BETWEEN -40 AND 55) AS lo,
         max(temp_c) FILTER (WHERE temp_c BETWEEN -40 AND 55) AS hi,
         avg(temp_c) FILTER (WHERE temp_c BETWEEN -40 AND 55) AS mean,
         coalesce(sum(rain_mm) FILTER (WHERE rain_mm BETWEEN 0 AND 50), 0) AS rain_mm
  FROM readings GROUP BY ALL
),
sun AS (
  SELECT wd.*, radians(latitude) AS phi, 2 * pi() * dayofyear(day) / 365 AS turn,
         0.409 * sin(2 * pi() * dayofyear(day) / 365 - 1.39) AS tilt
  FROM wd JOIN stations USING (station_id) WHERE latitude BETWEEN -90 AND 90
),
dusk AS (
  SELECT *, acos(greatest(-1, least(1, -tan(phi) * tan(tilt)))) AS w FROM sun
),
water AS (
  SELECT station_id, day, CAST(date_trunc('week', day) AS DATE) AS week_start, rain_mm,
         CASE WHEN mean IS NOT NULL THEN greatest(0, 0.0023 * 0.408 * (1440 / pi()) * 0.0820 * (1 + 0.033 * cos(turn))
           * (w * sin(phi) * sin(tilt) + cos(phi) * cos(tilt) * sin(w)) * (mean + 17.8) * sqrt(hi - lo)) END AS et0_mm
  FROM dusk
),
weekwater AS (
  SELECT station_id, week_start, count(et0_mm) AS days, sum(et0_mm) AS et0_mm, sum(rain_mm) AS rain_mm
  FROM water GROUP BY ALL HAVING count(et0_mm) > 0
)
