, t AS (SELECT station_id, ts, max(rain_mm) AS mm FROM readings WHERE rain_mm BETWEEN 0 AND 50 GROUP BY ALL),
sums AS (
  SELECT station_id, ts,
         sum(mm) OVER (PARTITION BY station_id ORDER BY ts RANGE BETWEEN INTERVAL 3599 SECONDS PRECEDING AND CURRENT ROW) AS h1,
         sum(mm) OVER (PARTITION BY station_id ORDER BY ts RANGE BETWEEN INTERVAL 21599 SECONDS PRECEDING AND CURRENT ROW) AS h6,
         sum(mm) OVER (PARTITION BY station_id ORDER BY ts RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW) AS h24
  FROM t
),
most AS (
  SELECT station_id, year(ts) AS y, [{'d': 1, 'mm': max(h1)}, {'d': 6, 'mm': max(h6)}, {'d': 24, 'mm': max(h24)}] AS m
  FROM sums GROUP BY ALL HAVING count(DISTINCT CAST(ts AS DATE)) >= 300
),
pooled AS (
  SELECT region_code, m.d AS duration_h, count(*) AS station_years, avg(m.mm) AS mean, stddev_samp(m.mm) * sqrt(6) / pi() AS g
  FROM (SELECT station_id, unnest(m) AS m FROM most) JOIN stations USING (station_id)
  WHERE region_code IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
)
SELECT region_code, duration_h, return_years, station_years,
       mean - 0.5772157 * g - g * ln(-ln(1 - 1 / return_years)) AS depth_mm
FROM pooled CROSS JOIN (SELECT unnest([2, 10, 50]) AS return_years)
