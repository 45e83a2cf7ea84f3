-- Per item barcode: item rows, bundle rows, products and price range.
SELECT i.bundle_item_upc, COUNT(*) AS item_rows, COUNT(DISTINCT i.bundle_id) AS bundle_rows,
       COUNT(DISTINCT b.bundle_upc) AS products, MIN(i.bundle_item_price) AS min_price,
       MAX(i.bundle_item_price) AS max_price
FROM bundle_item i JOIN bundle b ON b.bundle_id = i.bundle_id
GROUP BY i.bundle_item_upc
