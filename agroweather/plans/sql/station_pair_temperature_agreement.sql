, t AS (
  SELECT region_code, day, station_id, temp_mean_c
  FROM daily JOIN stations USING (station_id) WHERE region_code IS NOT NULL AND temp_mean_c IS NOT NULL
),
m AS (SELECT region_code, day, median(temp_mean_c) AS regional_median_c, count(*) AS stations FROM t GROUP BY ALL)
SELECT region_code, day, station_id, temp_mean_c, regional_median_c,
       temp_mean_c - regional_median_c AS departure_c, stations
FROM t JOIN m USING (region_code, day) WHERE abs(temp_mean_c - regional_median_c) > 5
