SELECT station_id, cycle_year, cycle, cycle_start, cycle_start + 364 AS cycle_end FROM cycles
