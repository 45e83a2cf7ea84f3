-- Ten best bundle products by units per account and month.
WITH u AS (
  SELECT CAST(date_trunc('month', filedate) AS DATE) AS month, lower(rtrim(accountname)) AS account_key,
         lower(rtrim(product_id)) AS product_key, SUM(net_quantity) AS units
  FROM shop_sales
  WHERE contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL AND fix_upc IS NULL
    AND filedate IS NOT NULL AND accountname IS NOT NULL AND product_id IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month, account_key ORDER BY units DESC NULLS LAST, product_key) AS INTEGER) AS rank
  FROM u
)
SELECT month, account_key, rank, product_key, units FROM r WHERE rank <= 10
