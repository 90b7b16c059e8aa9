SELECT station_id, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(*) AS readings,
       count(CASE WHEN loaded_at - ts > INTERVAL 7 DAYS THEN 1 END) AS late_readings,
       max(loaded_at) AS last_loaded_at
FROM readings GROUP BY 1, 2
