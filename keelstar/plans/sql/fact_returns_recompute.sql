-- uses: return_totals
SELECT return_sk, return_date, territory_key, product_key, sum(s.return_quantity)::BIGINT AS return_quantity,
       sum(if(s.loaded_at < t.loaded_at, s.return_quantity, 0))::BIGINT AS earlier_quantity,
       count(DISTINCT s.loaded_at) AS load_count, max(s.loaded_at) AS loaded_at, max(s.batch_id) AS batch_id
FROM staged_returns s JOIN return_totals t USING (return_date, territory_key, product_key)
GROUP BY ALL
