SELECT station_id, count(*) AS readings,
       count(CASE WHEN second(ts) <> 0 OR minute(ts) NOT IN (0, 15, 30, 45) THEN 1 END) AS off_grid,
       count(CASE WHEN second(ts) <> 0 OR minute(ts) NOT IN (0, 15, 30, 45) THEN 1 END) / count(*) AS share
FROM readings GROUP BY station_id
