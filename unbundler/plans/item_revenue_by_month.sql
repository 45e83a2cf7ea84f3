-- Bundle revenue attributed to item barcodes by weight, per month.
WITH bl AS (
  SELECT row_number() OVER () AS line_no, * FROM shop_sales
  WHERE contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL AND fix_upc IS NULL
    AND filedate IS NOT NULL AND accountname IS NOT NULL
), t AS (
  SELECT i.bundle_id, SUM(i.bundle_item_price) AS item_total
  FROM bundle_item i JOIN bundle b ON i.bundle_id = b.bundle_id GROUP BY 1
), lines AS (
  SELECT lower(rtrim(b.bundle_upc)) AS k, i.bundle_item_upc,
         COALESCE(COALESCE(i.bundle_item_price, 0) / NULLIF(t.item_total, 0), 0) AS w
  FROM bundle b JOIN bundle_item i ON i.bundle_id = b.bundle_id
  JOIN bundle_distributor d ON d.bundle_id = b.bundle_id
  LEFT JOIN t ON t.bundle_id = b.bundle_id
), m AS (
  SELECT bl.line_no, CAST(date_trunc('month', bl.filedate) AS DATE) AS month, bl.net_sales, bl.net_quantity,
         l.bundle_item_upc, SUM(l.w) AS iw
  FROM bl JOIN lines l ON lower(rtrim(bl.product_id)) = l.k
  GROUP BY 1, 2, 3, 4, 5
), s AS (
  SELECT *, SUM(iw) OVER (PARTITION BY line_no) AS ws FROM m
)
SELECT month, bundle_item_upc, SUM(net_sales * (iw / ws)) AS revenue, SUM(net_quantity) AS units
FROM s WHERE ws > 0 GROUP BY 1, 2
