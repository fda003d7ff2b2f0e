-- uses: file_load_verdicts
WITH required AS (
    SELECT DISTINCT load_type, run_at, unnest(CASE load_type
        WHEN 'incremental' THEN ['fact_sales', 'fact_returns']
        WHEN 'dims' THEN ['dim_customer', 'dim_product', 'dim_territory']
        WHEN 'full' THEN ['fact_sales', 'fact_returns', 'dim_customer', 'dim_product', 'dim_territory'] END) AS target_table
    FROM export_files
), judged AS (
    SELECT r.*, count(f.file_id) AS listed_files, sum(v.data_lines) AS line_count,
           CASE WHEN listed_files = 0 OR bool_or(v.verdict = 'missing') THEN 'missing'
                WHEN bool_and(v.verdict = 'valid') THEN 'valid' ELSE 'invalid' END AS outcome
    FROM required r LEFT JOIN export_files f USING (load_type, run_at, target_table)
    LEFT JOIN file_load_verdicts v ON v.file_id = f.file_id GROUP BY r.load_type, r.run_at, r.target_table
)
SELECT load_type, run_at, target_table, listed_files, outcome AS verdict, if(outcome = 'valid', line_count, 0)::BIGINT AS row_count,
       bool_and(outcome = 'valid') OVER (PARTITION BY load_type, run_at) AS run_passed
FROM judged
