-- Per load date: trimmed postal codes with two or more distinct trimmed city names.
SELECT load_date, trim(postal_code, ' ') AS postal_code, COUNT(DISTINCT trim(city, ' ')) AS city_names
FROM sales_feed
WHERE city IS NOT NULL AND postal_code IS NOT NULL
GROUP BY load_date, trim(postal_code, ' ')
HAVING COUNT(DISTINCT trim(city, ' ')) > 1
