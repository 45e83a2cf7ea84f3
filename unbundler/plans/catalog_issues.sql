-- Per bundle row: items, NULL prices, item total, links, rows sharing the upc, price gap.
SELECT b.bundle_id, b.bundle_upc,
  (SELECT COUNT(*) FROM bundle_item i WHERE i.bundle_id = b.bundle_id) AS items,
  (SELECT COUNT(*) FROM bundle_item i WHERE i.bundle_id = b.bundle_id AND i.bundle_item_price IS NULL) AS null_price_items,
  (SELECT SUM(bundle_item_price) FROM bundle_item i WHERE i.bundle_id = b.bundle_id) AS item_total,
  (SELECT COUNT(*) FROM bundle_distributor d WHERE d.bundle_id = b.bundle_id) AS link_rows,
  CASE WHEN b.bundle_upc IS NULL THEN 1 ELSE (SELECT COUNT(*) FROM bundle x WHERE x.bundle_upc = b.bundle_upc) END AS upc_rows,
  b.bundle_price - (SELECT SUM(bundle_item_price) FROM bundle_item i WHERE i.bundle_id = b.bundle_id) AS price_gap
FROM bundle b
