-- Monthly bundle lines, units, orders and revenue per account and product.
SELECT CAST(date_trunc('month', filedate) AS DATE) AS month, lower(rtrim(accountname)) AS account_key,
       lower(rtrim(product_id)) AS product_key, COUNT(*) AS lines, SUM(net_quantity) AS units,
       COUNT(DISTINCT order_id) AS "orders", SUM(net_sales) AS net_sales
FROM shop_sales
WHERE contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL AND fix_upc IS NULL
  AND filedate IS NOT NULL AND accountname IS NOT NULL
GROUP BY 1, 2, 3
