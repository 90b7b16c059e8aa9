-- Every pair of stations is measured; the nearest with a reading that day lends.
, span AS (SELECT station_id, min(day) AS a, max(day) AS b FROM daily GROUP BY 1),
calendar AS (SELECT station_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
open AS (SELECT * FROM calendar ANTI JOIN daily USING (station_id, day)),
place AS (
  SELECT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stations
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND station_code <> 'EM-000000'
),
pairs AS (
  SELECT a.station_id, b.station_id AS lender,
         2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
  FROM place a JOIN place b ON a.station_id <> b.station_id
),
lent AS (
  SELECT o.station_id, o.day, p.lender, p.km,
         row_number() OVER (PARTITION BY o.station_id, o.day ORDER BY p.km, p.lender) AS n
  FROM open o JOIN pairs p ON p.station_id = o.station_id AND p.km <= 100
  JOIN daily d ON d.station_id = p.lender AND d.day = o.day
)
SELECT c.station_id, c.day, l.lender AS filled_from, l.km AS distance_km,
       d.temp_min_c, d.temp_max_c, d.temp_mean_c, d.rain_mm
FROM calendar c LEFT JOIN lent l ON l.station_id = c.station_id AND l.day = c.day AND l.n = 1
LEFT JOIN daily d ON d.day = c.day AND d.station_id = coalesce(l.lender, c.station_id)
