-- Distinct trimmed region members of each batch, from rows whose region is set.
SELECT DISTINCT load_date, trim(region, ' ') AS region_name, trim(country, ' ') AS country_name
FROM sales_feed
WHERE region IS NOT NULL
