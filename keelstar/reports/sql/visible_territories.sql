SELECT DISTINCT role_name, territory_key
FROM access_roles r JOIN territories t ON r.continent = t.continent AND coalesce(r.country, t.country) = t.country
