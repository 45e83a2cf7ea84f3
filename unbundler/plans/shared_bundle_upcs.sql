-- Product ids held by more than one bundle row.
SELECT bundle_upc, COUNT(*) AS bundle_rows, COUNT(DISTINCT bundle_variant) AS variants,
       COUNT(DISTINCT bundle_size) AS sizes, COUNT(DISTINCT bundle_price) AS prices
FROM bundle WHERE bundle_upc IS NOT NULL GROUP BY bundle_upc HAVING COUNT(*) > 1
