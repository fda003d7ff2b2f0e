-- uses: clean_customer_sightings, dim_customer
SELECT customer_key, l.name_prefix, l.first_name, l.last_name, l.birth_date, v.marital_status, l.gender, l.email_address,
       v.annual_income, l.total_children, l.education_level, v.occupation, v.home_owner,
       scd_start_date, scd_end_date, scd_is_current, v.scd_version
FROM dim_customer v
JOIN (FROM clean_customer_sightings QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY customer_key)) l USING (customer_key)
