, d AS (SELECT DISTINCT ON (source_file, row_no) * FROM readings_raw),
re AS (SELECT *, left(source_file, length(source_file) - 9) || '.xlsx' AS original_file FROM d
       WHERE suffix(source_file, ' (1).xlsx')),
og AS (SELECT * FROM d WHERE source_file IN (SELECT original_file FROM re)),
j AS (
  SELECT coalesce(re.original_file, og.source_file) AS original_file, re.source_file AS re_file,
         re.row_no IS NOT NULL AS in_re, og.row_no IS NOT NULL AS in_og,
         (re.fecha IS DISTINCT FROM og.fecha OR re.temperature IS DISTINCT FROM og.temperature
          OR re.humidity IS DISTINCT FROM og.humidity OR re.precip_accum IS DISTINCT FROM og.precip_accum
          OR re.precip_rate IS DISTINCT FROM og.precip_rate OR re.solar_radiation IS DISTINCT FROM og.solar_radiation
          OR re.wind_speed IS DISTINCT FROM og.wind_speed) AS differs
  FROM re FULL OUTER JOIN og ON og.source_file = re.original_file AND og.row_no = re.row_no
)
SELECT max(re_file) AS source_file, original_file,
       count(CASE WHEN in_re AND in_og THEN 1 END) AS rows_paired,
       count(CASE WHEN in_re AND in_og AND differs THEN 1 END) AS rows_differing,
       count(CASE WHEN in_re AND NOT in_og THEN 1 END) AS only_in_reupload,
       count(CASE WHEN in_og AND NOT in_re THEN 1 END) AS only_in_original
FROM j GROUP BY original_file
HAVING max(re_file) IS NOT NULL AND count(CASE WHEN in_og THEN 1 END) > 0
