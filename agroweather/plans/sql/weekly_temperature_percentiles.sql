SELECT station_id, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(temp_c) AS n_temp,
       quantile_cont(temp_c, 0.1) AS p10_c, quantile_cont(temp_c, 0.5) AS p50_c, quantile_cont(temp_c, 0.9) AS p90_c
FROM readings GROUP BY 1, 2
