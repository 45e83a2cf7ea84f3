WITH items AS (
  SELECT i.*, b.bundle_id IS NULL AS orphan
  FROM bundle_item i LEFT JOIN (SELECT DISTINCT bundle_id FROM bundle) b ON i.bundle_id = b.bundle_id
), links AS (
  SELECT l.*, b.bundle_id IS NULL AS orphan
  FROM bundle_distributor l LEFT JOIN (SELECT DISTINCT bundle_id FROM bundle) b ON l.bundle_id = b.bundle_id
)
SELECT 'item' AS source, bundle_id, bundle_item_id, NULL::INT AS bundle_dist_id,
  CASE WHEN orphan THEN 'orphan' WHEN row_number() OVER (
    PARTITION BY orphan, bundle_id, bundle_item_upc, bundle_item_name, bundle_item_price ORDER BY bundle_item_id) > 1
  THEN 'repeated' ELSE 'kept' END AS status
FROM items
UNION ALL
SELECT 'link', bundle_id, NULL, bundle_dist_id,
  CASE WHEN orphan THEN 'orphan' WHEN row_number() OVER (
    PARTITION BY orphan, bundle_id, bundle_dist_id, bundle_dist_name, bundle_dist_acct) > 1
  THEN 'repeated' ELSE 'kept' END
FROM links
