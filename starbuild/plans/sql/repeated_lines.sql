-- Per load date: rows, distinct 21-column rows (NULLs equal), repeated rows.
SELECT load_date, COUNT(*) AS rows, COUNT(DISTINCT (row_id, order_id, order_date, ship_date, ship_mode, customer_id,
       customer_name, segment, country, city, state, postal_code, region, product_id, category, sub_category,
       product_name, sales, quantity, discount, profit)) AS distinct_rows,
       COUNT(*) - COUNT(DISTINCT (row_id, order_id, order_date, ship_date, ship_mode, customer_id,
       customer_name, segment, country, city, state, postal_code, region, product_id, category, sub_category,
       product_name, sales, quantity, discount, profit)) AS repeated_rows
FROM sales_feed
GROUP BY load_date
