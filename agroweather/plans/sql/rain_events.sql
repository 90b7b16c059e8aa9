-- An event begins where no wet reading lies in the six hours before.
, wet AS (
  SELECT station_id, ts, rain_mm, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS before
  FROM readings WHERE rain_mm > 0 AND rain_mm <= 50
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR ts > before + INTERVAL 6 HOURS)
            OVER (PARTITION BY station_id ORDER BY ts) AS event
  FROM wet
)
SELECT station_id, min(ts) AS event_start, max(ts) AS event_end, count(*) AS wet_readings, sum(rain_mm) AS depth_mm,
       max(rain_mm) * 4 AS peak_mm_h, arg_min(ts, {'mm': -rain_mm, 'ts': ts}) AS peak_at
FROM numbered GROUP BY station_id, event
