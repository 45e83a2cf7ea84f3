-- Accepted export lines: a known, unique recordseq and a known filedate.
SELECT * FROM shop_sales
WHERE recordseq IS NOT NULL AND filedate IS NOT NULL
  AND recordseq IN (SELECT recordseq FROM shop_sales GROUP BY recordseq HAVING COUNT(*) = 1)
