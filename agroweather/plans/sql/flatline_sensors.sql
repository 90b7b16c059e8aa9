, o AS (
  SELECT station_id, ts, temp_c,
         row_number() OVER (PARTITION BY station_id ORDER BY ts, source_file, row_no) AS i
  FROM readings
),
c AS (
  SELECT *, CASE WHEN temp_c IS NOT NULL AND lag(temp_c) OVER w IS NOT DISTINCT FROM temp_c THEN 0 ELSE 1 END AS brk
  FROM o WINDOW w AS (PARTITION BY station_id ORDER BY i)
),
s AS (SELECT *, sum(brk) OVER (PARTITION BY station_id ORDER BY i) AS run FROM c)
SELECT station_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS readings, any_value(temp_c) AS value_c
FROM s WHERE temp_c IS NOT NULL
GROUP BY station_id, run HAVING count(*) >= 12
