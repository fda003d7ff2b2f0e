-- uses: proper_names
SELECT c.* REPLACE (
    nullif(trim(name_prefix, ' '), '') AS name_prefix, f.proper AS first_name, l.proper AS last_name,
    nullif(gender, '') AS gender, lower(trim(email_address, ' ')) AS email_address)
FROM customer_extracts c JOIN proper_names f ON f.name = c.first_name JOIN proper_names l ON l.name = c.last_name
