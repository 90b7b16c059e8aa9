, w AS (
  SELECT wk.station_id, wk.week_start, a.cycle_year,
         CASE WHEN c.cycle IS NOT NULL THEN CAST((wk.week_start - a.cycle_start) // 7 + 1 AS INTEGER) END AS cycle_week,
         wk.temp_mean_c
  FROM wk
  LEFT JOIN allcycles a ON wk.week_start >= a.cycle_start AND wk.week_start < a.cycle_start + 364
  LEFT JOIN cycles c ON c.station_id = wk.station_id AND c.cycle_year = a.cycle_year
),
v AS (SELECT * FROM w WHERE cycle_week IS NOT NULL AND temp_mean_c IS NOT NULL)
SELECT v.station_id, v.week_start, v.cycle_year, v.cycle_week, v.temp_mean_c,
       avg(o.temp_mean_c) AS baseline_c, v.temp_mean_c - avg(o.temp_mean_c) AS anomaly_c,
       count(o.temp_mean_c) AS other_cycles
FROM v LEFT JOIN v o ON o.station_id = v.station_id AND o.cycle_week = v.cycle_week AND o.cycle_year <> v.cycle_year
GROUP BY v.station_id, v.week_start, v.cycle_year, v.cycle_week, v.temp_mean_c
