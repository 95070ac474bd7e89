-- Distinct trimmed state members of each batch, from rows whose state is set.
SELECT DISTINCT load_date, trim(state, ' ') AS state_name, trim(region, ' ') AS region_name
FROM sales_feed
WHERE state IS NOT NULL
