-- One archive row per archived line: earliest createdate, then smallest user and other columns; NULL ids kept.
SELECT recordseq, distributorid, formattypeid, filedate, product_id, variant_id, variant_type, description,
       amount, amountusd, quantity, accountname, createdate, createuser
FROM (
  SELECT *, row_number() OVER (PARTITION BY recordseq ORDER BY createdate NULLS FIRST, createuser NULLS FIRST,
      distributorid NULLS FIRST, formattypeid NULLS FIRST, filedate NULLS FIRST, product_id NULLS FIRST,
      variant_id NULLS FIRST, variant_type NULLS FIRST, description NULLS FIRST, amount NULLS FIRST,
      amountusd NULLS FIRST, quantity NULLS FIRST, accountname NULLS FIRST) AS rk
  FROM bundle_archive WHERE recordseq IS NOT NULL)
WHERE rk = 1
UNION ALL
SELECT * FROM bundle_archive WHERE recordseq IS NULL
