-- Per load date: trimmed row ids with two or more distinct typed lines.
WITH typed AS (
  SELECT DISTINCT load_date, trim(row_id, ' ') AS row_id, trim(order_id, ' ') AS order_id,
         CAST(strptime(trim(order_date, ' '), '%m/%d/%Y') AS DATE) AS order_date,
         CAST(strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE) AS ship_date,
         trim(ship_mode, ' ') AS ship_mode, trim(customer_id, ' ') AS customer_id, trim(country, ' ') AS country,
         trim(city, ' ') AS city, trim(state, ' ') AS state, trim(postal_code, ' ') AS postal_code,
         trim(region, ' ') AS region, trim(product_id, ' ') AS product_id,
         CAST(trim(sales, ' ') AS DOUBLE) AS sales, CAST(round(CAST(trim(quantity, ' ') AS DOUBLE)) AS BIGINT) AS quantity,
         CAST(trim(discount, ' ') AS DOUBLE) AS discount, CAST(trim(profit, ' ') AS DOUBLE) AS profit
  FROM sales_feed WHERE row_id IS NOT NULL
)
SELECT load_date, row_id, COUNT(*) AS variants FROM typed GROUP BY load_date, row_id HAVING COUNT(*) > 1
