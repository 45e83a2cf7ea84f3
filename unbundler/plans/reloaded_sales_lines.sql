-- Lines equal in every column but the load id and load time.
SELECT MIN(recordseq) AS recordseq, COUNT(*) AS copies, MIN(createdate) AS first_loaded, MAX(createdate) AS last_loaded
FROM shop_sales
GROUP BY filedate, accountname, "day", adjustment, cancelled, financial_status, fulfillment_status, order_id,
  order_name, sale_kind, sale_line_type, billing_city, billing_company, billing_region, billing_country, product_id,
  product_price, product_title, product_type, product_vendor, variant_id, variant_sku, variant_title, shipping_city,
  shipping_region, shipping_country, referrer_host, referrer_name, referrer_path, referrer_source, referrer_url,
  total_sales, discounts, gross_sales, net_sales, "orders", "returns", shipping, taxes, net_quantity,
  ordered_item_quantity, returned_item_quantity, fix_upc, distributorid, createuser, jobnumber, formattypeid,
  countryid, albumid, new_variant_sku
HAVING COUNT(*) > 1
