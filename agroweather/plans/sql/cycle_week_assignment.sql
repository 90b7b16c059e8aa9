SELECT d.station_id, d.day, c.cycle,
       CASE WHEN c.cycle IS NOT NULL THEN CAST((d.day - c.cycle_start) // 7 + 1 AS INTEGER) END AS cycle_week,
       a.cycle_year
FROM daily d
LEFT JOIN allcycles a ON d.day >= a.cycle_start AND d.day < a.cycle_start + 364
LEFT JOIN cycles c ON c.station_id = d.station_id AND c.cycle_year = a.cycle_year
