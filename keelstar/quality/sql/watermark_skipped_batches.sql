WITH placed AS (
    FROM (SELECT 'fact_sales' AS target_table, batch_id, loaded_at, order_quantity AS quantity FROM staged_sales
          UNION ALL SELECT 'fact_returns', batch_id, loaded_at, return_quantity FROM staged_returns)
    JOIN (SELECT target_table, batch_id, min(log_id) AS place FROM load_log WHERE load_status = 'success' GROUP BY ALL)
        USING (target_table, batch_id))
SELECT target_table, batch_id, watermark, count(*) AS skipped_rows, sum(quantity)::BIGINT AS skipped_quantity
FROM (SELECT *, (SELECT max(e.loaded_at) FROM placed e WHERE e.target_table = p.target_table AND e.place < p.place) AS watermark
      FROM placed p)
WHERE loaded_at <= watermark
GROUP BY ALL
