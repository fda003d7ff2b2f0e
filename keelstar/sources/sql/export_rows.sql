-- The good lines of files with a right header, with their values by field name.
-- uses: export_values, export_headers, file_load_verdicts
SELECT file_id, line_no, h.target_table, load_type, verdict = 'valid' AS is_valid, field, run_at AS loaded_at, h.batch_id
FROM (SELECT file_id, line_no, map_from_entries(list((field_name, text))) AS field
      FROM export_values WHERE is_right GROUP BY ALL HAVING count(fault) = 0)
JOIN export_headers h USING (file_id)
JOIN file_load_verdicts USING (file_id)
