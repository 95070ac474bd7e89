-- Distinct trimmed subcategory members of each batch, from rows whose sub_category is set.
SELECT DISTINCT load_date, trim(sub_category, ' ') AS subcategory_name, trim(category, ' ') AS category_name
FROM sales_feed
WHERE sub_category IS NOT NULL
