-- Per business column: NULLs, blanks, padded values, distinct values, longest value (characters).
WITH cells AS (
  SELECT unnest([
    {'column_name': 'row_id', 'value': row_id},
    {'column_name': 'order_id', 'value': order_id},
    {'column_name': 'order_date', 'value': order_date},
    {'column_name': 'ship_date', 'value': ship_date},
    {'column_name': 'ship_mode', 'value': ship_mode},
    {'column_name': 'customer_id', 'value': customer_id},
    {'column_name': 'customer_name', 'value': customer_name},
    {'column_name': 'segment', 'value': segment},
    {'column_name': 'country', 'value': country},
    {'column_name': 'city', 'value': city},
    {'column_name': 'state', 'value': state},
    {'column_name': 'postal_code', 'value': postal_code},
    {'column_name': 'region', 'value': region},
    {'column_name': 'product_id', 'value': product_id},
    {'column_name': 'category', 'value': category},
    {'column_name': 'sub_category', 'value': sub_category},
    {'column_name': 'product_name', 'value': product_name},
    {'column_name': 'sales', 'value': sales},
    {'column_name': 'quantity', 'value': quantity},
    {'column_name': 'discount', 'value': discount},
    {'column_name': 'profit', 'value': profit}
  ]) AS c
  FROM sales_feed
)
SELECT c.column_name AS column_name,
       COUNT(*) FILTER (WHERE c.value IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE c.value IS NOT NULL AND trim(c.value, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE starts_with(c.value, ' ') OR ends_with(c.value, ' ')) AS padded_count,
       COUNT(DISTINCT c.value) AS distinct_count,
       CAST(MAX(length(c.value)) AS INTEGER) AS max_length
FROM cells
GROUP BY c.column_name
