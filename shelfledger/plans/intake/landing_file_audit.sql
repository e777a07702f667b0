WITH line_counts AS (
    SELECT file_key, count(*) AS all_lines, count(*) FILTER (trim(line, ' ') = '') AS blanks
    FROM file_lines
    GROUP BY file_key
),
widths AS (
    SELECT file_key, header_fields, count(*) FILTER (len(cells) < header_fields) AS short_lines,
        count(*) FILTER (len(cells) > header_fields) AS long_lines
    FROM csv_lines
    GROUP BY file_key, header_fields
)
SELECT file_key, strlen(body) AS byte_count, coalesce(all_lines, 0) AS line_count, coalesce(blanks, 0) AS blank_lines,
    header_fields::INTEGER AS header_fields, short_lines, long_lines,
    CASE WHEN body <> ''
        THEN nullif(first_value(file_key) OVER (PARTITION BY body ORDER BY landed_at, file_key), file_key)
    END AS copy_of
FROM landing_files LEFT JOIN line_counts USING (file_key) LEFT JOIN widths USING (file_key)
