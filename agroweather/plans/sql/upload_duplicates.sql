, f AS (
  SELECT source_file, count(*) AS landed_rows, count(DISTINCT row_no) AS distinct_rows,
         suffix(source_file, ' (1).xlsx') AS is_reupload
  FROM readings_raw GROUP BY source_file
),
g AS (
  SELECT *, CASE WHEN is_reupload THEN left(source_file, length(source_file) - 9) || '.xlsx' ELSE source_file END AS original_file
  FROM f
)
SELECT source_file, landed_rows, distinct_rows, landed_rows - distinct_rows AS repeated_rows, is_reupload, original_file,
       original_file IN (SELECT source_file FROM f) AS original_landed
FROM g
