-- Distinct trimmed ship_mode members of each batch, from rows whose ship_mode is set.
SELECT DISTINCT load_date, trim(ship_mode, ' ') AS ship_mode
FROM sales_feed
WHERE ship_mode IS NOT NULL
