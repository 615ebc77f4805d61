-- uses: csv_fields, csv_records
SELECT
    file_id,
    in_good_file AS has_right_header,
    count(features) AS record_count,
    count(*) FILTER (line_no > 1 AND regexp_matches(line_text, '[^\s\x{FEFF}]')) - record_count
        AS refused_count,
    count(*) FILTER (line_no > 1) - record_count - refused_count AS blank_count
FROM csv_fields LEFT JOIN csv_records USING (file_id, line_no)
GROUP BY 1, 2
