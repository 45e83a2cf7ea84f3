-- Batches archived by earlier runs.
WITH a AS (
  SELECT filedate, lower(rtrim(accountname)) AS account_key, recordseq, COUNT(*) AS n, MIN(amount) AS amount,
         MIN(createdate) AS f, MAX(createdate) AS l
  FROM bundle_archive
  WHERE recordseq IS NOT NULL AND filedate IS NOT NULL AND accountname IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT filedate, account_key, SUM(n) AS archive_rows, COUNT(*) AS archived_lines,
       CAST(SUM(amount) AS DECIMAL(28,4)) AS amount, MIN(f) AS first_archived, MAX(l) AS last_archived
FROM a GROUP BY 1, 2
