-- Non-NULL dates and numbers of rows with a row id that cannot be typed, one row per failing value.
WITH cells AS (
  SELECT load_date, source_file, trim(row_id, ' ') AS row_id,
         unnest([{'column_name': 'order_date', 'value': order_date, 'bad': try_strptime(trim(order_date, ' '), '%m/%d/%Y') IS NULL},
                 {'column_name': 'ship_date', 'value': ship_date, 'bad': try_strptime(trim(ship_date, ' '), '%m/%d/%Y') IS NULL},
                 {'column_name': 'sales', 'value': sales, 'bad': TRY_CAST(trim(sales, ' ') AS DOUBLE) IS NULL},
                 {'column_name': 'quantity', 'value': quantity, 'bad': TRY_CAST(trim(quantity, ' ') AS DOUBLE) IS NULL},
                 {'column_name': 'discount', 'value': discount, 'bad': TRY_CAST(trim(discount, ' ') AS DOUBLE) IS NULL},
                 {'column_name': 'profit', 'value': profit, 'bad': TRY_CAST(trim(profit, ' ') AS DOUBLE) IS NULL}]) AS c
  FROM sales_feed WHERE row_id IS NOT NULL
)
SELECT load_date, source_file, row_id, c.column_name AS column_name, c.value AS value
FROM cells WHERE c.value IS NOT NULL AND c.bad
