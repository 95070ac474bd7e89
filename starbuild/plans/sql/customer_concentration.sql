-- The ten customer ids (NULL as one group) with most feed rows, and their share of all rows.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, rows, rows / (SELECT COUNT(*) FROM sales_feed)::DOUBLE AS share
FROM (SELECT trim(customer_id, ' ') AS customer_id, COUNT(*) AS rows FROM sales_feed GROUP BY 1)
ORDER BY rows DESC, customer_id ASC NULLS LAST
LIMIT 10
