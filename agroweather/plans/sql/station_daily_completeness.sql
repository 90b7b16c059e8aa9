SELECT station_id, CAST(ts AS DATE) AS day, count(*) AS readings,
       count(DISTINCT hour(ts) * 4 + minute(ts) // 15) AS slots_filled,
       CAST(count(DISTINCT hour(ts) * 4 + minute(ts) // 15) AS DOUBLE) / 96 AS completeness,
       count(temp_c) AS temp_filled
FROM readings GROUP BY 1, 2
