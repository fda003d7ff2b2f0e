-- uses: export_headers, export_records, export_values
SELECT file_id, if(loads, 'success', 'failed') AS load_status,
       if(loads, list_sort(list_distinct([name FOR name IN names IF NOT list_contains(expected, name)])), []) AS stripped_fields,
       if(loads, coalesce(total, 0), 0) AS row_count, if(loads, coalesce(quantity, 0), 0)::BIGINT AS total_quantity
FROM (
    SELECT *, coalesce(list_sort([name FOR name IN names IF list_contains(expected, name)]) = list_sort(expected), false)
              AND coalesce(malformed, 0) + coalesce(faults, 0) = 0 AS loads
    FROM export_headers
    LEFT JOIN (SELECT file_id, count(*) AS total, count(*) FILTER (is_malformed) AS malformed
               FROM export_records GROUP BY ALL) USING (file_id)
    LEFT JOIN (SELECT file_id, count(fault) AS faults,
                      sum(try_cast(text AS SMALLINT)) FILTER (field_name LIKE '%Quantity') AS quantity
               FROM export_values GROUP BY ALL) USING (file_id)
    WHERE target_table IN ('fact_sales', 'fact_returns'))
