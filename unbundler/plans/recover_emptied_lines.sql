-- Emptied sales lines, each with the archived sale it stands for.
WITH archived AS (
  SELECT *, lower(rtrim(accountname)) AS account, lower(rtrim(product_id)) AS product, lower(rtrim(variant_type)) AS variant
  FROM bundle_archive
  WHERE recordseq IS NOT NULL AND recordseq NOT IN (SELECT recordseq FROM shop_sales WHERE recordseq IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY recordseq ORDER BY createdate NULLS FIRST, createuser NULLS FIRST) = 1
), a AS (
  SELECT *, row_number() OVER (PARTITION BY filedate, account, product, variant, quantity ORDER BY recordseq) AS place FROM archived
), emptied AS (
  SELECT *, lower(rtrim(accountname)) AS account, lower(rtrim(product_id)) AS product, lower(rtrim(variant_title)) AS variant
  FROM shop_sales
  WHERE COALESCE(product_title, variant_id, fix_upc) IS NULL AND COALESCE(product_price, total_sales, gross_sales, net_sales) IS NULL
), e AS (
  SELECT *, row_number() OVER (PARTITION BY filedate, account, product, variant, net_quantity ORDER BY recordseq NULLS FIRST) AS place
  FROM emptied
)
SELECT e.recordseq, a.recordseq AS archived_recordseq, a.description AS product_title, a.variant_id, CAST(a.amount AS DOUBLE) AS net_sales
FROM e LEFT JOIN a ON a.filedate = e.filedate AND a.account = e.account AND a.product IS NOT DISTINCT FROM e.product
  AND a.variant = e.variant AND a.quantity = e.net_quantity AND a.place = e.place
