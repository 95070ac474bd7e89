-- One row per day from January 1 of the earliest readable order or ship date's year to
-- December 31 of the latest's year: yyyymmdd key, parts, ISO week, weekday 0 = Sunday, names.
WITH dates AS (
  SELECT CAST(try_strptime(trim(order_date, ' '), '%m/%d/%Y') AS DATE) AS d FROM sales_feed WHERE row_id IS NOT NULL
  UNION ALL
  SELECT CAST(try_strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE) FROM sales_feed WHERE row_id IS NOT NULL
),
bounds AS (SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 31) AS hi FROM dates WHERE d IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM bounds)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, strftime(full_date, '%b') AS month_name,
       CAST(weekofyear(full_date) AS INTEGER) AS week, CAST(day(full_date) AS INTEGER) AS day,
       CAST(dayofweek(full_date) AS INTEGER) AS day_of_week, strftime(full_date, '%a') AS day_name,
       dayofweek(full_date) IN (0, 6) AS is_weekend
FROM days
