, req AS (
  SELECT ['Fecha', 'Temperature (°C)', 'Humidity (%)', 'Precip. Accum. (mm)', 'Precip. Rate. (mm/hr)',
          'Solar Radiation (W/m²)', 'Speed (km/h)'] AS r
)
SELECT u.source_file, u.station_id,
       list_filter(req.r, lambda h: NOT list_contains(u.header_cells, h)) AS missing,
       list_filter(u.header_cells, lambda h: NOT list_contains(req.r, h)) AS extra,
       list_filter(u.header_cells, lambda h: list_contains(req.r, h)) <> list_filter(req.r, lambda h: list_contains(u.header_cells, h)) AS reordered,
       u.sheet_names[1] AS first_sheet,
       len(list_filter(req.r, lambda h: NOT list_contains(u.header_cells, h))) = 0 AS is_valid
FROM upload_files u, req
