-- Items whose bundle id is NULL or unknown.
SELECT bundle_item_id, bundle_id, bundle_item_upc,
       CASE WHEN bundle_id IS NULL THEN 'no_bundle_id' ELSE 'unknown_bundle' END AS reason
FROM bundle_item i
WHERE bundle_id IS NULL OR NOT EXISTS (SELECT 1 FROM bundle b WHERE b.bundle_id = i.bundle_id)
