-- Per source file and load date: rows, rows without a row id, distinct trimmed row ids.
SELECT source_file, load_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE row_id IS NULL) AS null_row_ids,
       COUNT(DISTINCT trim(row_id, ' ')) AS distinct_row_ids
FROM sales_feed
GROUP BY source_file, load_date
