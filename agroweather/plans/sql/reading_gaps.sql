, t AS (
  SELECT station_id, ts AS gap_start, lead(ts) OVER (PARTITION BY station_id ORDER BY ts) AS gap_end
  FROM (SELECT DISTINCT station_id, ts FROM readings)
),
g AS (
  SELECT station_id, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS DOUBLE) / 60.0 AS gap_minutes
  FROM t WHERE gap_end IS NOT NULL
)
SELECT station_id, gap_start, gap_end, gap_minutes, CAST(floor(gap_minutes / 15) - 1 AS BIGINT) AS slots_missed
FROM g WHERE gap_minutes > 60
