-- uses: export_records, export_values
SELECT file_id, line_no, target_table, if(is_malformed, 'malformed', fault) AS reason, field_name, line_text
FROM export_records
LEFT JOIN (SELECT file_id, line_no, arg_min(fault, usual_position) AS fault, arg_min(field_name, usual_position) AS field_name
           FROM export_values v WHERE v.fault IS NOT NULL GROUP BY ALL) USING (file_id, line_no)
WHERE is_right AND (is_malformed OR fault IS NOT NULL)
