-- Distinct trimmed segment members of each batch, from rows whose segment is set.
SELECT DISTINCT load_date, trim(segment, ' ') AS segment_name
FROM sales_feed
WHERE segment IS NOT NULL
