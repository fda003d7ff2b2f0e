-- uses: customer_sightings
WITH timeline AS (
    SELECT customer_key, loaded_at, annual_income IS NOT NULL AS is_present
    FROM (SELECT customer_key, unnest((SELECT list(DISTINCT loaded_at) FROM customer_extracts)) AS loaded_at
          FROM (SELECT DISTINCT customer_key FROM customer_extracts))
    LEFT JOIN customer_sightings USING (customer_key, loaded_at)
    QUALIFY (annual_income, marital_status, home_owner, occupation) IS DISTINCT FROM
            lag((annual_income, marital_status, home_owner, occupation)) OVER (PARTITION BY customer_key ORDER BY loaded_at)),
spans AS (
    SELECT customer_key, loaded_at AS opens, lead(loaded_at) OVER (PARTITION BY customer_key ORDER BY loaded_at) AS ends
    FROM timeline QUALIFY is_present)
SELECT customer_key, count(*) AS versions, count(*) FILTER (ends IS NULL) AS open_versions,
       count(*) FILTER (ends < next_opens) AS gap_count, count(*) FILTER (ends > next_opens) AS overlap_count,
       count(*) FILTER (opens::DATE = ends::DATE) AS same_day_versions
FROM (SELECT *, lead(opens) OVER (PARTITION BY customer_key ORDER BY opens) AS next_opens FROM spans)
GROUP BY ALL HAVING open_versions != 1 OR gap_count > 0 OR overlap_count > 0 OR same_day_versions > 0
