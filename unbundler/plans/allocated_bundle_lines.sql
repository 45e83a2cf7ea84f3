-- Item prices in cents per bundle row, largest remainders take the leftover cents.
WITH j AS (
  SELECT b.bundle_id, b.bundle_price, i.bundle_item_id, i.bundle_item_upc, i.bundle_item_price,
         SUM(i.bundle_item_price) OVER (PARTITION BY b.bundle_id) AS item_total
  FROM bundle b JOIN bundle_item i ON i.bundle_id = b.bundle_id
), w AS (
  SELECT *, CAST(round(bundle_price * 100) AS BIGINT) AS c,
         CAST(round(bundle_price * 100) AS BIGINT) * (COALESCE(bundle_item_price, 0) / item_total) AS exact
  FROM j WHERE bundle_price IS NOT NULL AND item_total > 0
), f AS (
  SELECT *, CAST(floor(exact) AS BIGINT) AS base, exact - floor(exact) AS rem FROM w
), r AS (
  SELECT *, c - SUM(base) OVER (PARTITION BY bundle_id) AS leftover,
         row_number() OVER (PARTITION BY bundle_id ORDER BY rem DESC, bundle_item_id) AS rk
  FROM f
)
SELECT bundle_id, bundle_item_id, bundle_item_upc,
       CAST(base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS BIGINT) AS cents,
       CAST((base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END) / 100.0 AS DECIMAL(18,2)) AS line_price
FROM r
