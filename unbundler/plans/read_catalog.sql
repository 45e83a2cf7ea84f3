-- Rows read, NULL ids, repeated ids and over-long text per catalog table.
SELECT 'bundle' AS table_name, COUNT(*) AS rows_read,
  COUNT(*) FILTER (WHERE bundle_id IS NULL) AS null_ids,
  COUNT(*) FILTER (WHERE bundle_id IN (SELECT bundle_id FROM bundle GROUP BY bundle_id HAVING COUNT(*) > 1)) AS repeated_ids,
  COUNT(*) FILTER (WHERE length(bundle_upc) > 255 OR length(bundle_variant) > 255 OR length(bundle_size) > 255
                   OR length(bundle_name) > 255) AS long_texts
FROM bundle
UNION ALL
SELECT 'bundle_item', COUNT(*), COUNT(*) FILTER (WHERE bundle_item_id IS NULL),
  COUNT(*) FILTER (WHERE bundle_item_id IN (SELECT bundle_item_id FROM bundle_item GROUP BY 1 HAVING COUNT(*) > 1)),
  COUNT(*) FILTER (WHERE length(bundle_item_upc) > 255 OR length(bundle_item_name) > 255)
FROM bundle_item
UNION ALL
SELECT 'bundle_distributor', COUNT(*), 0, 0,
  COUNT(*) FILTER (WHERE length(bundle_dist_name) > 255 OR length(bundle_dist_acct) > 255)
FROM bundle_distributor
