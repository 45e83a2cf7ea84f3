-- Bundle lines with text or amounts that do not fit the archive columns.
WITH c AS (
  SELECT * FROM shop_sales
  WHERE contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL
    AND filedate IS NOT NULL AND accountname IS NOT NULL
)
SELECT recordseq, 'product_id' AS column_name, 'too_long' AS problem FROM c WHERE length(product_id) > 255
UNION ALL SELECT recordseq, 'variant_id', 'too_long' FROM c WHERE length(variant_id) > 255
UNION ALL SELECT recordseq, 'variant_type', 'too_long' FROM c WHERE length(variant_title) > 255
UNION ALL SELECT recordseq, 'description', 'too_long' FROM c WHERE length(product_title) > 255
UNION ALL SELECT recordseq, 'accountname', 'too_long' FROM c WHERE length(accountname) > 255
UNION ALL SELECT recordseq, 'amount', 'overflow' FROM c
  WHERE net_sales IS NOT NULL AND TRY_CAST(net_sales AS DECIMAL(18,4)) IS NULL
