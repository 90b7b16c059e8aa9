-- Hours below 7 °C per station and numbered cycle: readings colder than the
-- threshold on days inside the cycle, a quarter hour each.
SELECT c.station_id, CAST(c.cycle AS BIGINT) AS cycle, c.cycle_start,
       CAST(count(*) FILTER (WHERE r.temp_c < 7) AS BIGINT) AS chill_readings,
       count(*) FILTER (WHERE r.temp_c < 7) * 0.25 AS chill_hours
FROM readings r
JOIN cycles c ON c.station_id = r.station_id
 AND CAST(r.ts AS DATE) >= c.cycle_start AND CAST(r.ts AS DATE) < c.cycle_start + 364
GROUP BY c.station_id, c.cycle, c.cycle_start
