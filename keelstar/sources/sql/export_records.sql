-- Data lines split into their raw fields.
-- uses: export_text, export_headers
SELECT file_id, line_no, target_table, is_right, names, line_text,
       regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw_fields,
       NOT regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+')
           OR len(raw_fields) != len(names) AS is_malformed
FROM export_text JOIN export_headers USING (file_id)
WHERE NOT is_header
