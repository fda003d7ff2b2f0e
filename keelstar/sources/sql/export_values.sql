-- One row per expected field of each well-formed data line, with its text and fault.
-- uses: export_fields, export_records
SELECT file_id, line_no, target_table, is_right, field_name, usual_position, text,
       CASE WHEN text IS NULL THEN if(may_be_null, NULL, 'null')
            WHEN kind = 'text' THEN if(length(text) > max_length, 'length', NULL)
            WHEN NOT CASE kind
                WHEN 'date' THEN regexp_full_match(text, '\d\d?/\d\d?/[1-9]\d{3}')
                    AND try_strptime(text, '%d/%m/%Y') IS NOT NULL
                WHEN 'bigint' THEN regexp_full_match(text, '-?\d+')
                    AND try_cast(text AS BIGINT) IS NOT NULL
                WHEN 'int' THEN regexp_full_match(text, '-?\d+')
                    AND try_cast(text AS INT) IS NOT NULL
                WHEN 'smallint' THEN regexp_full_match(text, '-?\d+')
                    AND try_cast(text AS SMALLINT) IS NOT NULL
                WHEN 'cost' THEN regexp_full_match(text, '-?\d+(\.\d+)?')
                    AND coalesce(abs(try_cast(text AS DECIMAL(30, 4))) < 1e6, false)
                ELSE regexp_full_match(text, '-?\d+(\.\d+)?')
                    AND coalesce(abs(try_cast(text AS DECIMAL(30, 2))) < 1e8, false)
            END THEN 'type' END AS fault
FROM (
    SELECT *, raw_fields[list_position(names, field_name)] AS raw,
           if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) AS unquoted,
           if(unquoted IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
                           '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, unquoted) AS text
    FROM export_records JOIN export_fields USING (target_table)
    WHERE NOT is_malformed)
