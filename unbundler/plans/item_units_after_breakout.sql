-- Item lines of earlier breakouts per barcode.
SELECT fix_upc, COUNT(*) AS lines, SUM(net_quantity) AS units, SUM(net_sales) AS net_sales,
       COUNT(DISTINCT lower(rtrim(accountname))) AS accounts, MIN(filedate) AS first_filedate,
       MAX(filedate) AS last_filedate
FROM shop_sales WHERE fix_upc IS NOT NULL AND variant_id IS NOT NULL AND fix_upc = variant_id
GROUP BY fix_upc
