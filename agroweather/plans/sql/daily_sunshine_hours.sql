SELECT station_id, CAST(ts AS DATE) AS day, CAST(count(CASE WHEN solar_wm2 > 0 THEN 1 END) AS DOUBLE) * 0.25 AS sunshine_hours,
       count(CASE WHEN solar_wm2 > 0 THEN 1 END) > 0 AS is_sunny
FROM readings GROUP BY 1, 2
