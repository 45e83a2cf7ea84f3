-- Bundle products sold by an account that none of their distributor links names ('N/A' names every account).
WITH links AS (
  SELECT lower(rtrim(b.bundle_upc)) AS product_key, list_sort(list_distinct(list(lower(rtrim(d.bundle_dist_acct))))) AS link_accounts
  FROM bundle b JOIN bundle_distributor d ON d.bundle_id = b.bundle_id
  WHERE b.bundle_upc IS NOT NULL
  GROUP BY 1
), sold AS (
  SELECT lower(rtrim(product_id)) AS product_key, lower(rtrim(accountname)) AS account_key, COUNT(*) AS lines,
         SUM(net_sales) AS net_sales
  FROM shop_sales
  WHERE contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL AND fix_upc IS NULL
    AND filedate IS NOT NULL AND accountname IS NOT NULL
  GROUP BY 1, 2
)
SELECT s.product_key, s.account_key, s.lines, s.net_sales, l.link_accounts
FROM sold s JOIN links l ON s.product_key = l.product_key
WHERE NOT list_contains(l.link_accounts, s.account_key) AND NOT list_contains(l.link_accounts, 'n/a')
