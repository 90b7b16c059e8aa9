, f AS (SELECT station_id, day, temp_min_c, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS island
        FROM daily WHERE is_frost)
SELECT station_id, min(day) AS spell_start, max(day) AS spell_end, CAST(count(*) AS INTEGER) AS days,
       min(temp_min_c) AS min_temp_c
FROM f GROUP BY station_id, island
