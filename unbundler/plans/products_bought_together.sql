-- Products other than bundles that share orders.
WITH bought AS (
  SELECT DISTINCT order_id, lower(rtrim(product_id)) AS product FROM shop_sales
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM bundle WHERE lower(rtrim(bundle_upc)) = lower(rtrim(product_id)))
), orders AS (SELECT product, COUNT(*) AS n FROM bought GROUP BY ALL)
SELECT x.product AS product_a, y.product AS product_b, COUNT(*) AS orders_together, any_value(a.n) AS orders_a,
       any_value(b.n) AS orders_b, COUNT(*) / any_value(a.n) AS share_a, COUNT(*) / any_value(b.n) AS share_b
FROM bought x JOIN bought y ON x.order_id = y.order_id AND x.product < y.product
JOIN orders a ON a.product = x.product JOIN orders b ON b.product = y.product
GROUP BY 1, 2
