SELECT station_id, CAST(month(ts) AS INTEGER) AS month_of_year, CAST(hour(ts) AS INTEGER) AS hour_of_day,
       avg(temp_c) AS temp_mean_c, count(temp_c) AS temp_readings
FROM readings WHERE temp_c IS NOT NULL GROUP BY 1, 2, 3
