-- Distinct trimmed city members of each batch, from rows whose city is set.
SELECT DISTINCT load_date, trim(city, ' ') AS city_name, trim(postal_code, ' ') AS postal_code, trim(state, ' ') AS state_name
FROM sales_feed
WHERE city IS NOT NULL
