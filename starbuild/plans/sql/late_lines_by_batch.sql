-- Per load date: lines with a readable order date, lines older than 120 days, oldest order date.
WITH lines AS (
  SELECT load_date, CAST(try_strptime(trim(order_date, ' '), '%m/%d/%Y') AS DATE) AS od
  FROM sales_feed WHERE row_id IS NOT NULL
)
SELECT load_date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE load_date - od > 120) AS late_rows,
       MIN(od) AS oldest_order_date
FROM lines WHERE od IS NOT NULL
GROUP BY load_date
