-- Distinct trimmed customer members of each batch, from rows whose customer_id is set.
SELECT DISTINCT load_date, trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name, trim(segment, ' ') AS segment_name
FROM sales_feed
WHERE customer_id IS NOT NULL
