-- uses: export_headers, export_records, bad_line_quarantine
SELECT file_id, target_table, batch_id,
       CASE WHEN names IS NULL THEN 'missing' WHEN NOT is_right THEN 'bad_header'
            WHEN bad > 0 THEN 'bad_lines' ELSE 'valid' END AS verdict,
       coalesce(total, 0) AS data_lines, if(is_right, coalesce(bad, 0), NULL) AS bad_lines,
       if(verdict = 'valid', data_lines, 0) AS row_count, if(verdict = 'valid', 'success', 'failed') AS load_status
FROM export_headers
LEFT JOIN (SELECT file_id, count(*) AS total FROM export_records GROUP BY ALL) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS bad FROM bad_line_quarantine GROUP BY ALL) USING (file_id)
