-- Distinct trimmed product members of each batch, from rows whose product_id is set.
SELECT DISTINCT load_date, trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name, trim(sub_category, ' ') AS subcategory_name
FROM sales_feed
WHERE product_id IS NOT NULL
