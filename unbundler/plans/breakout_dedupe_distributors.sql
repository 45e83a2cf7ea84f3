-- Children of the default batch, each item once however many distributor links its bundle has.
WITH parents AS (
  SELECT * FROM shop_sales
  WHERE filedate = DATE '2019-11-22' AND lower(rtrim(accountname)) = 'kestrel sound'
    AND contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL
), lines AS (
  SELECT lower(rtrim(b.bundle_upc)) AS k, i.bundle_item_upc, i.bundle_item_name, i.bundle_item_price
  FROM bundle b JOIN bundle_item i ON i.bundle_id = b.bundle_id
  WHERE b.bundle_id IN (SELECT bundle_id FROM bundle_distributor)
)
SELECT p.recordseq AS parent_recordseq, p.filedate, p.accountname, p."day", p.adjustment, p.cancelled,
  p.financial_status, p.fulfillment_status, p.order_id, p.order_name, p.sale_kind, p.sale_line_type,
  p.billing_city, p.billing_company, p.billing_region, p.billing_country, p.product_id,
  l.bundle_item_price AS product_price, l.bundle_item_name AS product_title, p.product_type, p.product_vendor,
  l.bundle_item_upc AS variant_id, p.variant_sku, p.variant_title, p.shipping_city, p.shipping_region,
  p.shipping_country, p.referrer_host, p.referrer_name, p.referrer_path, p.referrer_source, p.referrer_url,
  l.bundle_item_price AS total_sales, p.discounts, l.bundle_item_price AS gross_sales,
  l.bundle_item_price AS net_sales, p."orders", p."returns", p.shipping, p.taxes, p.net_quantity,
  p.ordered_item_quantity, p.returned_item_quantity, l.bundle_item_upc AS fix_upc, p.distributorid,
  p.createdate, p.createuser, p.jobnumber, p.formattypeid, p.countryid, p.albumid, p.new_variant_sku
FROM parents p LEFT JOIN lines l ON lower(rtrim(p.product_id)) = l.k
