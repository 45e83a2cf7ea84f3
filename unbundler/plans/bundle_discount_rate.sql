-- Discounts on bundle gross sales per account and month.
SELECT CAST(date_trunc('month', filedate) AS DATE) AS month, lower(rtrim(accountname)) AS account_key,
       SUM(gross_sales) AS gross_sales, SUM(discounts) AS discounts,
       CASE WHEN SUM(gross_sales) <> 0 THEN -SUM(discounts) / SUM(gross_sales) END AS discount_rate,
       COUNT(*) FILTER (WHERE discounts < 0) AS discounted_lines
FROM shop_sales
WHERE contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL AND fix_upc IS NULL
  AND filedate IS NOT NULL AND accountname IS NOT NULL
GROUP BY 1, 2
