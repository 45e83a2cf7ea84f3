-- Sales lines whose id an archive run recorded.
SELECT s.recordseq, s.filedate, s.accountname, a.archive_rows, a.first_archived
FROM shop_sales s JOIN (
  SELECT recordseq, COUNT(*) AS archive_rows, MIN(createdate) AS first_archived
  FROM bundle_archive WHERE recordseq IS NOT NULL GROUP BY 1) a ON a.recordseq = s.recordseq
