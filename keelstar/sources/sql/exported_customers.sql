-- uses: export_rows
SELECT load_type, file_id, line_no, field['CustomerKey']::BIGINT AS customer_key, field['Prefix'] AS name_prefix,
       field['FirstName'] AS first_name, field['LastName'] AS last_name,
       strptime(field['BirthDate'], '%d/%m/%Y')::DATE AS birth_date, field['MaritalStatus'] AS marital_status,
       field['Gender'] AS gender, field['EmailAddress'] AS email_address, field['AnnualIncome']::INT AS annual_income,
       field['TotalChildren']::SMALLINT AS total_children, field['EducationLevel'] AS education_level,
       field['Occupation'] AS occupation, field['HomeOwner'] AS home_owner, loaded_at, batch_id
FROM export_rows WHERE target_table = 'dim_customer' AND is_valid
