SELECT station_id, day, rain_accum_max_mm AS gauge_mm, rain_mm AS estimated_mm,
       rain_accum_max_mm - rain_mm AS difference_mm
FROM daily
