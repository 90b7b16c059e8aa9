, f AS (SELECT station_id, day, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS island
        FROM daily WHERE rain_mm = 0)
SELECT station_id, min(day) AS spell_start, max(day) AS spell_end, CAST(count(*) AS INTEGER) AS days
FROM f GROUP BY station_id, island HAVING count(*) >= 7
