-- Bundle lines loaded after their batch's latest archive time.
WITH b AS (
  SELECT filedate, lower(rtrim(accountname)) AS account_key, MAX(createdate) AS archived_at
  FROM bundle_archive
  WHERE recordseq IS NOT NULL AND filedate IS NOT NULL AND accountname IS NOT NULL
  GROUP BY 1, 2
)
SELECT s.recordseq, s.filedate, lower(rtrim(s.accountname)) AS account_key, s.createdate, b.archived_at
FROM shop_sales s JOIN b ON s.filedate = b.filedate AND lower(rtrim(s.accountname)) = b.account_key
WHERE contains(lower(s.product_title), 'bundle') AND s.variant_title IS NOT NULL
  AND s.createdate IS NOT NULL AND s.createdate > b.archived_at
