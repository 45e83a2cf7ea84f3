-- Per batch: parents, their revenue, the children a default breakout makes and their revenue, unmatched parents.
WITH lines AS (
  SELECT lower(rtrim(b.bundle_upc)) AS k, COUNT(*) AS n, SUM(i.bundle_item_price) AS total
  FROM bundle b JOIN bundle_item i ON i.bundle_id = b.bundle_id
  JOIN bundle_distributor d ON d.bundle_id = b.bundle_id
  GROUP BY 1
)
SELECT s.filedate, lower(rtrim(s.accountname)) AS account_key, COUNT(*) AS parents, SUM(s.net_sales) AS parent_net,
       SUM(COALESCE(l.n, 1)) AS children, SUM(l.total) AS child_net, COUNT(*) FILTER (WHERE l.k IS NULL) AS unmatched_parents
FROM shop_sales s LEFT JOIN lines l ON lower(rtrim(s.product_id)) = l.k
WHERE contains(lower(s.product_title), 'bundle') AND s.variant_title IS NOT NULL
  AND s.filedate IS NOT NULL AND s.accountname IS NOT NULL
GROUP BY 1, 2
