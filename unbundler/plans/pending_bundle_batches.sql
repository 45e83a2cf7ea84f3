-- Batches with bundle lines that no archive run touched.
SELECT filedate, lower(rtrim(accountname)) AS account_key, COUNT(*) AS lines, SUM(net_sales) AS net_sales,
       MIN(createdate) AS first_loaded, MAX(createdate) AS last_loaded
FROM shop_sales s
WHERE contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL AND fix_upc IS NULL
  AND filedate IS NOT NULL AND accountname IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bundle_archive a WHERE a.recordseq IS NOT NULL AND a.filedate = s.filedate
                  AND lower(rtrim(a.accountname)) = lower(rtrim(s.accountname)))
GROUP BY 1, 2
