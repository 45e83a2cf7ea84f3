-- What the items of each catalog row cost together; rows without items are left out.
SELECT bundle_id, bundle_upc, cost AS item_total
FROM (SELECT bundle_id, SUM(bundle_item_price) AS cost FROM bundle_item GROUP BY bundle_id)
INNER JOIN bundle USING (bundle_id)
