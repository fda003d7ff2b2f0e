-- Each first and last name with its capitalised form, character by character.
SELECT name, coalesce(array_to_string(list_transform(range(1, length(name) + 1), lambda i:
           CASE WHEN NOT regexp_matches(name[i], '[\p{L}\p{Nd}]') THEN name[i]
                WHEN i > 1 AND regexp_matches(name[i - 1], '[\p{L}\p{Nd}]') THEN lower(name[i])
                ELSE upper(name[i]) END), ''), '') AS proper
FROM (SELECT first_name AS name FROM customer_extracts UNION SELECT last_name FROM customer_extracts)
