-- Distinct trimmed category members of each batch, from rows whose category is set.
SELECT DISTINCT load_date, trim(category, ' ') AS category_name
FROM sales_feed
WHERE category IS NOT NULL
