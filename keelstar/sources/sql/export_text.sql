-- The non-empty lines of listed files, decoded from Latin-1.
SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], '') AS line_text
FROM export_lines SEMI JOIN export_files USING (file_id)
WHERE octet_length(line_bytes) > 0
