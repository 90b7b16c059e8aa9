SELECT week_start, CAST(rank AS INTEGER) AS rank, station_id, energy_whm2
FROM (SELECT week_start, station_id, energy_whm2,
             row_number() OVER (PARTITION BY week_start ORDER BY energy_whm2 DESC, station_id) AS rank
      FROM weekly)
WHERE rank <= 10
