-- Earlier item lines that look like bundle lines, per batch.
SELECT filedate, lower(rtrim(accountname)) AS account_key, COUNT(*) AS lines, SUM(net_sales) AS net_sales
FROM shop_sales
WHERE fix_upc IS NOT NULL AND variant_id IS NOT NULL AND fix_upc = variant_id
  AND contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL
  AND filedate IS NOT NULL AND accountname IS NOT NULL
GROUP BY 1, 2
