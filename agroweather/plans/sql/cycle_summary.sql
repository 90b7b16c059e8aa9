, rc AS (
  SELECT r.*, c.cycle, c.cycle_start FROM readings r
  JOIN cycles c ON c.station_id = r.station_id AND CAST(r.ts AS DATE) >= c.cycle_start
       AND CAST(r.ts AS DATE) < c.cycle_start + 364
),
dc AS (
  SELECT d.*, c.cycle FROM daily d
  JOIN cycles c ON c.station_id = d.station_id AND d.day >= c.cycle_start AND d.day < c.cycle_start + 364
),
s AS (
  SELECT station_id, cycle, min(cycle_start) AS cycle_start, avg(temp_c) AS temp_mean_c,
         coalesce(sum(rain_mm), 0) AS rain_mm, coalesce(sum(energy_whm2), 0) AS energy_whm2,
         coalesce(sum(thermal_ch), 0) AS thermal_ch
  FROM rc GROUP BY 1, 2
),
f AS (
  SELECT station_id, cycle, count(DISTINCT week_start) AS weeks_observed, count(*) AS days_observed,
         count(CASE WHEN is_frost THEN 1 END) AS frost_days, count(CASE WHEN is_sunny THEN 1 END) AS sunny_days
  FROM dc GROUP BY 1, 2
)
SELECT s.station_id, s.cycle, s.cycle_start, CAST(f.weeks_observed AS BIGINT) AS weeks_observed,
       CAST(f.days_observed AS BIGINT) AS days_observed, s.temp_mean_c, s.rain_mm, s.energy_whm2, s.thermal_ch,
       CAST(f.frost_days AS BIGINT) AS frost_days, CAST(f.sunny_days AS BIGINT) AS sunny_days
FROM s JOIN f USING (station_id, cycle)
