-- Every station's hours against the median of the other stations, pair by pair.
, h AS (
  SELECT station_id, date_trunc('hour', ts) AS hour, avg(temp_c) AS t FROM readings WHERE temp_c BETWEEN -40 AND 55 GROUP BY ALL
),
network AS (
  SELECT s.station_id, h.hour, median(h.t) AS n FROM (SELECT DISTINCT station_id FROM h) s JOIN h ON h.station_id <> s.station_id
  GROUP BY ALL
),
tried AS (
  SELECT h.station_id, CAST(date_trunc('month', h.hour) AS DATE) AS month, s.shift, count(*) AS pairs,
         CASE WHEN min(h.t) < max(h.t) AND min(n.n) < max(n.n) THEN corr(h.t, n.n) END AS c
  FROM h CROSS JOIN (SELECT CAST(range AS INTEGER) AS shift FROM range(-12, 13)) s
  JOIN network n ON n.station_id = h.station_id AND n.hour = h.hour - s.shift * INTERVAL 1 HOUR
  GROUP BY ALL
)
SELECT station_id, month, arg_max(shift, {'c': c, 'near': -abs(shift), 'sign': -shift}) AS offset_hours,
       max(c) AS correlation, max(c) FILTER (WHERE shift = 0) AS correlation_unshifted
FROM tried GROUP BY ALL HAVING count(*) = 25 AND min(pairs) >= 240 AND count(c) = 25
