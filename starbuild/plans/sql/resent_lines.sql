-- Per load date: distinct typed lines; lines whose row id came in an earlier batch; those of them
-- with no earlier line of equal order id, dates and measures (corrections).
WITH t AS (
  SELECT DISTINCT load_date, trim(row_id, ' ') AS row_id, trim(order_id, ' ') AS order_id,
         CAST(strptime(trim(order_date, ' '), '%m/%d/%Y') AS DATE) AS od,
         CAST(strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE) AS sd,
         trim(ship_mode, ' ') AS sm, trim(customer_id, ' ') AS cu, trim(country, ' ') AS co, trim(city, ' ') AS ci,
         trim(state, ' ') AS st, trim(postal_code, ' ') AS pc, trim(region, ' ') AS re, trim(product_id, ' ') AS pr,
         CAST(trim(sales, ' ') AS DOUBLE) AS sa, CAST(round(CAST(trim(quantity, ' ') AS DOUBLE)) AS BIGINT) AS qu,
         CAST(trim(discount, ' ') AS DOUBLE) AS di, CAST(trim(profit, ' ') AS DOUBLE) AS pf
  FROM sales_feed WHERE row_id IS NOT NULL
)
SELECT load_date, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM t e WHERE e.row_id = t.row_id AND e.load_date < t.load_date)) AS resent_lines,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM t e WHERE e.row_id = t.row_id AND e.load_date < t.load_date)
                        AND NOT EXISTS (SELECT 1 FROM t e WHERE e.row_id = t.row_id AND e.load_date < t.load_date
                            AND e.order_id IS NOT DISTINCT FROM t.order_id AND e.od IS NOT DISTINCT FROM t.od
                            AND e.sd IS NOT DISTINCT FROM t.sd AND e.sa IS NOT DISTINCT FROM t.sa
                            AND e.qu IS NOT DISTINCT FROM t.qu AND e.di IS NOT DISTINCT FROM t.di
                            AND e.pf IS NOT DISTINCT FROM t.pf)) AS corrected_lines
FROM t
GROUP BY load_date
