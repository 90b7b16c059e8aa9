, h AS (
  SELECT station_id, CAST(ts AS DATE) AS day, hour(ts) AS hour,
         avg(humidity_pct) FILTER (WHERE humidity_pct BETWEEN 0 AND 100) AS humidity
  FROM readings GROUP BY ALL
),
humid AS (SELECT station_id, day, count(*) AS humid_hours FROM h WHERE humidity >= 90 GROUP BY ALL),
cold AS (
  SELECT station_id, CAST(ts AS DATE) AS day, min(temp_c) AS low FROM readings WHERE temp_c BETWEEN -40 AND 55 GROUP BY ALL
),
risk AS (
  SELECT station_id, day, humid_hours, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS run
  FROM humid JOIN cold USING (station_id, day) WHERE humid_hours >= 6 AND low >= 10
)
SELECT station_id, min(day) AS period_start, max(day) AS period_end, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(humid_hours) AS BIGINT) AS humid_hours
FROM risk GROUP BY station_id, run HAVING count(*) >= 2
