-- Distinct trimmed country members of each batch, from rows whose country is set.
SELECT DISTINCT load_date, trim(country, ' ') AS country_name
FROM sales_feed
WHERE country IS NOT NULL
