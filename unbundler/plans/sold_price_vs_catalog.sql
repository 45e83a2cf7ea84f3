-- Bundle variants sold more than half a cent away from their catalog price.
WITH p AS (
  SELECT lower(rtrim(bundle_upc)) AS product_key, lower(rtrim(bundle_variant)) AS variant_key,
         MIN(bundle_price) AS catalog_price
  FROM bundle GROUP BY 1, 2
), l AS (
  SELECT lower(rtrim(product_id)) AS product_key, lower(rtrim(variant_id)) AS variant_key, product_price
  FROM shop_sales
  WHERE contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL AND fix_upc IS NULL
    AND filedate IS NOT NULL AND accountname IS NOT NULL
)
SELECT l.product_key, l.variant_key, COUNT(*) AS lines, MIN(product_price) AS sold_min,
       MAX(product_price) AS sold_max, MIN(catalog_price) AS catalog_price
FROM l JOIN p ON l.product_key = p.product_key AND l.variant_key = p.variant_key
WHERE product_price IS NOT NULL AND catalog_price IS NOT NULL AND abs(product_price - catalog_price) > 0.005
GROUP BY 1, 2
