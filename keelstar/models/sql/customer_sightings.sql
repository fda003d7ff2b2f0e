-- One row per customer and extract, with the number of the version that it belongs to.
SELECT *, (sum(opens::INT) OVER (PARTITION BY customer_key ORDER BY loaded_at))::SMALLINT AS scd_version
FROM (
    SELECT *, (annual_income, marital_status, home_owner, occupation) IS DISTINCT FROM
              lag((annual_income, marital_status, home_owner, occupation))
                  OVER (PARTITION BY customer_key ORDER BY loaded_at) AS opens
    FROM (
        FROM customer_extracts
        QUALIFY row_number() OVER (
            PARTITION BY customer_key, loaded_at
            ORDER BY name_prefix NULLS FIRST, first_name, last_name, birth_date, marital_status, gender NULLS FIRST,
                     email_address, annual_income, total_children, education_level, occupation, home_owner, batch_id) = 1))
