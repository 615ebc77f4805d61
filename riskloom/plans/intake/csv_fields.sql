-- Each delivered line as a list of fields, and whether its file has the right header.
-- uses: feature_names
WITH lines AS (
    SELECT
        *,
        [
            trim(regexp_replace(trim(f), '^"(.*)"$', '\1'))
            FOR f IN split(ltrim(line_text, chr(65279)), ',')
        ] AS fields
    FROM card_csv_lines
),
header AS (SELECT list(wire_name ORDER BY feature_no) || ['Class'] AS names FROM feature_names)
SELECT lines.*, bool_or(line_no = 1 AND fields = names) OVER (PARTITION BY file_id) AS in_good_file
FROM lines, header
