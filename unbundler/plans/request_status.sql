-- Status of each distinct requested batch.
WITH r AS (
  SELECT filedate, lower(rtrim(accountname)) AS account_key, COUNT(*) AS requests, MAX(requested_at) AS last_requested
  FROM breakout_requests WHERE filedate IS NOT NULL AND accountname IS NOT NULL GROUP BY 1, 2
)
SELECT r.*, CASE
  WHEN NOT EXISTS (SELECT 1 FROM shop_sales s WHERE s.filedate = r.filedate AND lower(rtrim(s.accountname)) = r.account_key)
    THEN 'no_data'
  WHEN EXISTS (SELECT 1 FROM bundle_archive a WHERE a.filedate = r.filedate AND lower(rtrim(a.accountname)) = r.account_key
               AND a.recordseq IS NOT NULL AND a.createdate >= r.last_requested - INTERVAL 1 HOUR)
    THEN 'served'
  ELSE 'pending' END AS status
FROM r
