SELECT station_id, max(ts) AS last_ts, max(loaded_at) AS last_loaded_at,
       CAST((SELECT max(CAST(ts AS DATE)) FROM readings) - max(CAST(ts AS DATE)) AS INTEGER) AS days_silent
FROM readings GROUP BY station_id
