, t AS (
  SELECT r.station_id, a.cycle_year, coalesce(sum(r.thermal_ch), 0) AS thermal_ch
  FROM readings r JOIN allcycles a ON CAST(r.ts AS DATE) >= a.cycle_start AND CAST(r.ts AS DATE) < a.cycle_start + 364
  GROUP BY 1, 2
),
k AS (
  SELECT s.region_code, t.cycle_year, t.station_id, s.station_name, t.thermal_ch,
         row_number() OVER (PARTITION BY s.region_code, t.cycle_year ORDER BY t.thermal_ch DESC, t.station_id) AS rank
  FROM t JOIN stations s ON s.station_id = t.station_id WHERE s.region_code IS NOT NULL
)
SELECT region_code, cycle_year, CAST(rank AS INTEGER) AS rank, station_id, station_name, thermal_ch FROM k WHERE rank <= 3
