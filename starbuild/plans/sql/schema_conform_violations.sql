-- Per table column and rule: distinct members per batch (dimensions) or typed lines (fact)
-- breaking the NOT NULL or length rule, summed over all batches.
SELECT 'country' AS table_name, 'country_name' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length(country_name) > 100) AS violations FROM (SELECT DISTINCT load_date, trim(country, ' ') AS country_name FROM sales_feed WHERE country IS NOT NULL)
UNION ALL
SELECT 'region' AS table_name, 'region_name' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length(region_name) > 100) AS violations FROM (SELECT DISTINCT load_date, trim(region, ' ') AS region_name, trim(country, ' ') AS country_name FROM sales_feed WHERE region IS NOT NULL)
UNION ALL
SELECT 'state' AS table_name, 'state_name' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length(state_name) > 100) AS violations FROM (SELECT DISTINCT load_date, trim(state, ' ') AS state_name, trim(region, ' ') AS region_name FROM sales_feed WHERE state IS NOT NULL)
UNION ALL
SELECT 'city' AS table_name, 'city_name' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length(city_name) > 100) AS violations FROM (SELECT DISTINCT load_date, trim(city, ' ') AS city_name, trim(postal_code, ' ') AS postal_code, trim(state, ' ') AS state_name FROM sales_feed WHERE city IS NOT NULL)
UNION ALL
SELECT 'city' AS table_name, 'postal_code' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length(postal_code) > 20) AS violations FROM (SELECT DISTINCT load_date, trim(city, ' ') AS city_name, trim(postal_code, ' ') AS postal_code, trim(state, ' ') AS state_name FROM sales_feed WHERE city IS NOT NULL)
UNION ALL
SELECT 'category' AS table_name, 'category_name' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length(category_name) > 100) AS violations FROM (SELECT DISTINCT load_date, trim(category, ' ') AS category_name FROM sales_feed WHERE category IS NOT NULL)
UNION ALL
SELECT 'subcategory' AS table_name, 'subcategory_name' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length(subcategory_name) > 100) AS violations FROM (SELECT DISTINCT load_date, trim(sub_category, ' ') AS subcategory_name, trim(category, ' ') AS category_name FROM sales_feed WHERE sub_category IS NOT NULL)
UNION ALL
SELECT 'segment' AS table_name, 'segment_name' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length(segment_name) > 100) AS violations FROM (SELECT DISTINCT load_date, trim(segment, ' ') AS segment_name FROM sales_feed WHERE segment IS NOT NULL)
UNION ALL
SELECT 'ship_mode' AS table_name, 'ship_mode' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length(ship_mode) > 50) AS violations FROM (SELECT DISTINCT load_date, trim(ship_mode, ' ') AS ship_mode FROM sales_feed WHERE ship_mode IS NOT NULL)
UNION ALL
SELECT 'product' AS table_name, 'product_id' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length(product_id) > 50) AS violations FROM (SELECT DISTINCT load_date, trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name, trim(sub_category, ' ') AS subcategory_name FROM sales_feed WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'product' AS table_name, 'product_name' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length(product_name) > 300) AS violations FROM (SELECT DISTINCT load_date, trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name, trim(sub_category, ' ') AS subcategory_name FROM sales_feed WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'product', 'product_name', 'not_null', COUNT(*) FILTER (WHERE product_name IS NULL) FROM (SELECT DISTINCT load_date, trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name, trim(sub_category, ' ') AS subcategory_name FROM sales_feed WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'customer' AS table_name, 'customer_id' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length(customer_id) > 50) AS violations FROM (SELECT DISTINCT load_date, trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name, trim(segment, ' ') AS segment_name FROM sales_feed WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'customer' AS table_name, 'customer_name' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length(customer_name) > 200) AS violations FROM (SELECT DISTINCT load_date, trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name, trim(segment, ' ') AS segment_name FROM sales_feed WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'customer', 'customer_name', 'not_null', COUNT(*) FILTER (WHERE customer_name IS NULL) FROM (SELECT DISTINCT load_date, trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name, trim(segment, ' ') AS segment_name FROM sales_feed WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'fact_sales', 'row_id', 'max_length', COUNT(*) FILTER (WHERE length(row_id) > 50) FROM (SELECT trim(row_id, ' ') AS row_id, trim(order_id, ' ') AS order_id, sales, quantity, discount, profit FROM sales_feed WHERE row_id IS NOT NULL)
UNION ALL
SELECT 'fact_sales', 'order_id', 'max_length', COUNT(*) FILTER (WHERE length(order_id) > 50) FROM (SELECT trim(row_id, ' ') AS row_id, trim(order_id, ' ') AS order_id, sales, quantity, discount, profit FROM sales_feed WHERE row_id IS NOT NULL)
UNION ALL
SELECT 'fact_sales', 'order_id', 'not_null', COUNT(*) FILTER (WHERE order_id IS NULL) FROM (SELECT trim(row_id, ' ') AS row_id, trim(order_id, ' ') AS order_id, sales, quantity, discount, profit FROM sales_feed WHERE row_id IS NOT NULL)
UNION ALL
SELECT 'fact_sales', 'sales', 'not_null', COUNT(*) FILTER (WHERE sales IS NULL) FROM (SELECT trim(row_id, ' ') AS row_id, trim(order_id, ' ') AS order_id, sales, quantity, discount, profit FROM sales_feed WHERE row_id IS NOT NULL)
UNION ALL
SELECT 'fact_sales', 'quantity', 'not_null', COUNT(*) FILTER (WHERE quantity IS NULL) FROM (SELECT trim(row_id, ' ') AS row_id, trim(order_id, ' ') AS order_id, sales, quantity, discount, profit FROM sales_feed WHERE row_id IS NOT NULL)
UNION ALL
SELECT 'fact_sales', 'discount', 'not_null', COUNT(*) FILTER (WHERE discount IS NULL) FROM (SELECT trim(row_id, ' ') AS row_id, trim(order_id, ' ') AS order_id, sales, quantity, discount, profit FROM sales_feed WHERE row_id IS NOT NULL)
UNION ALL
SELECT 'fact_sales', 'profit', 'not_null', COUNT(*) FILTER (WHERE profit IS NULL) FROM (SELECT trim(row_id, ' ') AS row_id, trim(order_id, ' ') AS order_id, sales, quantity, discount, profit FROM sales_feed WHERE row_id IS NOT NULL)
