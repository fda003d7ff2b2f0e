-- uses: export_fields, export_text
SELECT *, coalesce(list_sort(names) = list_sort(expected), false) AS is_right
FROM (
    SELECT f.*, strftime(run_at, '%Y%m%d_%H%M%S') AS batch_id, string_split(line_text, ',') AS names,
           coalesce((SELECT list(field_name ORDER BY usual_position) FROM export_fields e
                     WHERE e.target_table = f.target_table), []) AS expected
    FROM export_files f LEFT JOIN (FROM export_text WHERE is_header) USING (file_id))
