-- Per-batch lines, bundle lines, late lines and last load time over the whole stream.
SELECT filedate, lower(rtrim(accountname)) AS account_key, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL) AS bundle_lines,
       COUNT(*) FILTER (WHERE createdate > CAST(filedate AS TIMESTAMP) + INTERVAL 2 DAYS) AS late_lines,
       MAX(createdate) AS last_loaded
FROM shop_sales
WHERE filedate IS NOT NULL AND accountname IS NOT NULL AND createdate IS NOT NULL
GROUP BY 1, 2
