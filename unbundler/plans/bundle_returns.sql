-- Returns of bundle products.
SELECT lower(rtrim(product_id)) AS product_key, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE sale_kind = 'return') AS return_lines,
       SUM(returned_item_quantity) AS returned_units, SUM("returns") AS refunded,
       COUNT(*) FILTER (WHERE sale_kind = 'return') / COUNT(*) AS return_rate
FROM shop_sales
WHERE contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL AND fix_upc IS NULL
  AND filedate IS NOT NULL AND accountname IS NOT NULL
GROUP BY 1
