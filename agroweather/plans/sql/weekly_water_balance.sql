, b AS (
  SELECT w.station_id, w.week_start, a.cycle_year, w.rain_mm, w.et0_mm, w.rain_mm - w.et0_mm AS balance_mm
  FROM weekwater w LEFT JOIN allcycles a ON w.week_start >= a.cycle_start AND w.week_start < a.cycle_start + 364
)
SELECT *, (SELECT sum(e.balance_mm) FROM b e WHERE e.station_id = b.station_id AND e.cycle_year = b.cycle_year
           AND e.week_start <= b.week_start) AS balance_to_date_mm
FROM b
