SELECT header_cells, count(*) AS files, count(DISTINCT station_id) AS stations,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM upload_files GROUP BY header_cells
