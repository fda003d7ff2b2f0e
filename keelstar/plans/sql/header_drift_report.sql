-- uses: export_headers
SELECT file_id, target_table,
       list_sort([name FOR name IN expected IF NOT list_contains(names, name)]) AS lacking_fields,
       list_sort(list_distinct([name FOR name IN names IF NOT list_contains(expected, name)])) AS extra_fields,
       list_sort([entry.key FOR entry IN map_entries(list_histogram(names)) IF entry.value > 1]) AS repeated_fields,
       is_right AS accepted, is_right AND names != expected AS reordered
FROM export_headers WHERE names IS NOT NULL
