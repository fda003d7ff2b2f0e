-- uses: export_fields, export_values
SELECT target_table, field_name, count(line_no) AS checked_lines,
       count(*) FILTER (fault = 'null') AS null_faults, count(*) FILTER (fault = 'type') AS type_faults,
       count(*) FILTER (fault = 'length') AS length_faults,
       count(line_no) FILTER (may_be_null AND text IS NULL) AS allowed_nulls
FROM export_fields LEFT JOIN (FROM export_values WHERE is_right) USING (target_table, field_name)
GROUP BY ALL
