-- Parent revenue of the default batch next to the revenue of its children.
WITH parents AS (
  SELECT * FROM shop_sales
  WHERE filedate = DATE '2019-11-22' AND lower(rtrim(accountname)) = 'kestrel sound'
    AND contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL
), lines AS (
  SELECT lower(rtrim(b.bundle_upc)) AS k, i.bundle_item_price
  FROM bundle b JOIN bundle_item i ON i.bundle_id = b.bundle_id
  JOIN bundle_distributor d ON d.bundle_id = b.bundle_id
), c AS (
  SELECT l.k, l.bundle_item_price FROM parents p LEFT JOIN lines l ON lower(rtrim(p.product_id)) = l.k
)
SELECT (SELECT COUNT(*) FROM parents) AS parents, (SELECT SUM(net_sales) FROM parents) AS parent_net,
       (SELECT COUNT(*) FROM c) AS children, (SELECT SUM(bundle_item_price) FROM c) AS child_net,
       (SELECT COUNT(*) FROM c WHERE k IS NULL) AS unmatched_parents
