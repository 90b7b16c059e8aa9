SELECT station_id, week_start, days, et0_mm FROM weekwater
