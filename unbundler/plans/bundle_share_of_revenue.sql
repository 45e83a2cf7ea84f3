-- Bundle share of each account's monthly net revenue.
WITH m AS (
  SELECT CAST(date_trunc('month', filedate) AS DATE) AS month, lower(rtrim(accountname)) AS account_key,
         SUM(net_sales) AS net_sales,
         COALESCE(SUM(net_sales) FILTER (WHERE contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL
                                         AND fix_upc IS NULL), 0) AS bundle_net_sales
  FROM shop_sales WHERE filedate IS NOT NULL AND accountname IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN net_sales <> 0 THEN bundle_net_sales / net_sales END AS share FROM m
