-- Every pair of a frost-free start and end day is tried for the longest run.
, d AS (
  SELECT r.station_id, a.cycle_year, CAST(r.ts AS DATE) AS day, min(r.temp_c) < 4 AS frost
  FROM readings r JOIN allcycles a ON CAST(r.ts AS DATE) >= a.cycle_start AND CAST(r.ts AS DATE) < a.cycle_start + 364
  WHERE r.temp_c BETWEEN -40 AND 55 GROUP BY ALL
),
f AS (
  SELECT station_id, cycle_year, count(*) FILTER (WHERE frost) AS frost_days,
         min(day) FILTER (WHERE frost) AS first_frost, max(day) FILTER (WHERE frost) AS last_frost
  FROM d GROUP BY ALL
),
clear AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.station_id, d.cycle_year ORDER BY day) AS n
  FROM d JOIN f USING (station_id, cycle_year) WHERE NOT frost AND day > first_frost AND day < last_frost
),
run AS (
  SELECT a.station_id, a.cycle_year, a.day AS s, b.day AS e,
         row_number() OVER (PARTITION BY a.station_id, a.cycle_year ORDER BY b.day - a.day DESC, a.day) AS best
  FROM clear a JOIN clear b ON a.station_id = b.station_id AND a.cycle_year = b.cycle_year
   AND b.n >= a.n AND b.day - a.day = b.n - a.n
)
SELECT f.station_id, f.cycle_year, f.frost_days, f.first_frost, f.last_frost, s AS frost_free_start,
       e AS frost_free_end, CAST(coalesce(e - s + 1, 0) AS INTEGER) AS frost_free_days
FROM f LEFT JOIN run ON run.station_id = f.station_id AND run.cycle_year = f.cycle_year AND best = 1
