-- Each item's share of its bundle, listed for every distributor link.
WITH costed AS (
  SELECT *, SUM(bundle_item_price) OVER (PARTITION BY bundle_id) AS cost FROM bundle_item
), weighed AS (
  SELECT bundle_id, bundle_item_upc, bundle_item_name, bundle_item_price, bundle_item_price / cost AS share FROM costed
)
SELECT bundle_upc, bundle_item_upc, bundle_item_name, bundle_price, bundle_item_price,
       share AS bundle_weight, share * bundle_price AS bundle_line_price
FROM bundle_distributor INNER JOIN weighed USING (bundle_id) INNER JOIN bundle USING (bundle_id)
