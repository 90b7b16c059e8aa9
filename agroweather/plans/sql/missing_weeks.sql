, span AS (
  SELECT station_id, min(week_start) AS lo, max(week_start) AS hi FROM daily GROUP BY station_id
),
every AS (
  SELECT station_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAYS)) AS DATE) AS week_start FROM span
)
SELECT e.station_id, e.week_start FROM every e
WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE d.station_id = e.station_id AND d.week_start = e.week_start)
