SELECT source_file, station_id, loaded_at, file_bytes FROM upload_files u
WHERE NOT EXISTS (SELECT 1 FROM readings_raw r WHERE r.source_file = u.source_file)
