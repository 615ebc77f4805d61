-- The records of the delivered files that have the right header.
-- uses: csv_fields
SELECT
    file_id,
    line_no,
    [try_cast(f AS DOUBLE) FOR f IN fields[1:30]] AS features,
    try_cast(fields[31] AS INT) AS class_label
FROM csv_fields
WHERE in_good_file
  AND line_no > 1
  AND len(fields) = 31
  AND fields[31] IN ('0', '1')
  AND len([
      f FOR f IN fields[1:30]
      IF regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND isfinite(try_cast(f AS DOUBLE))
  ]) = 30
