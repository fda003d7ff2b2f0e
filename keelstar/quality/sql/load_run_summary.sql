SELECT *, row_number() OVER (PARTITION BY target_table ORDER BY started_at DESC, batch_id, load_type) AS recency
FROM (
    SELECT batch_id, load_type, target_table, count(*) AS attempts,
           count(*) FILTER (load_status != 'success') AS failed_attempts, count(DISTINCT source_file) AS file_count,
           coalesce(sum(row_count) FILTER (load_status = 'success'), 0)::BIGINT AS loaded_rows,
           min(started_at) AS started_at, max(finished_at) AS finished_at
    FROM load_log GROUP BY ALL)
