-- Bundle lines of any batch whose product matches no catalog line, per product key.
SELECT lower(rtrim(product_id)) AS product_key, COUNT(*) AS lines, SUM(net_sales) AS net_sales,
       MIN(filedate) AS first_filedate, MAX(filedate) AS last_filedate
FROM shop_sales s
WHERE contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM bundle b JOIN bundle_item i ON i.bundle_id = b.bundle_id
    JOIN bundle_distributor d ON d.bundle_id = b.bundle_id
    WHERE lower(rtrim(b.bundle_upc)) = lower(rtrim(s.product_id)))
GROUP BY 1
