-- The returns of each key's latest load.
SELECT md5(strftime(return_date, '%Y-%m-%d') || '-' || territory_key || '-' || product_key) AS return_sk,
       return_date, territory_key, product_key, sum(return_quantity)::BIGINT AS return_quantity,
       loaded_at, max(batch_id) AS batch_id
FROM (FROM staged_returns QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY return_date, territory_key, product_key))
GROUP BY return_date, territory_key, product_key, loaded_at
