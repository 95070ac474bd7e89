-- The ten product ids with most distinct (id, name, subcategory) variants, all rows as one batch.
SELECT product_id, COUNT(*) AS variants
FROM (SELECT DISTINCT trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name,
             trim(sub_category, ' ') AS sub_category
      FROM sales_feed WHERE product_id IS NOT NULL)
GROUP BY product_id
HAVING COUNT(*) > 1
ORDER BY variants DESC, product_id
LIMIT 10
