-- All readings at once: successive times, cold runs, and what follows them.
, t AS (SELECT station_id, ts, min(temp_c) AS c FROM readings WHERE temp_c BETWEEN -40 AND 55 GROUP BY ALL),
s AS (
  SELECT *, lag(c) OVER w AS c0, lag(ts) OVER w AS t0, lead(ts) OVER w AS t1 FROM t WINDOW w AS (PARTITION BY station_id ORDER BY ts)
),
r AS (
  SELECT *, count(*) FILTER (WHERE c < 4 AND NOT coalesce(c0 < 4 AND ts <= t0 + INTERVAL 1 HOUR, false))
            OVER (PARTITION BY station_id ORDER BY ts) AS run FROM s
),
runs AS (
  SELECT station_id, run, min(ts) AS cold_since, max(ts) AS last, min(c) AS lowest_c, arg_max({'t': t1}, ts).t AS t1
  FROM r WHERE c < 4 GROUP BY ALL
)
SELECT station_id, cold_since,
       (SELECT min(t.ts) FROM t WHERE t.station_id = runs.station_id AND t.ts >= cold_since + INTERVAL 2 HOURS) AS raised_at,
       CASE WHEN t1 <= last + INTERVAL 1 HOUR THEN t1 END AS cleared_at, lowest_c
FROM runs WHERE last >= cold_since + INTERVAL 2 HOURS
