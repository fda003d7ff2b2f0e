-- uses: customer_sightings, current_customers
SELECT customer_key,
       CASE WHEN c.loaded_at < (SELECT max(loaded_at) FROM customer_extracts) THEN 'absent'
            WHEN NOT c.opens THEN 'unchanged' WHEN scd_version = 1 THEN 'new' ELSE 'changed' END AS outcome,
       scd_version, o.loaded_at AS valid_from, o.annual_income
FROM current_customers c JOIN (FROM customer_sightings WHERE opens) o USING (customer_key, scd_version)
