-- Sales after breaking out every requested batch once; batches with over-long archive text stay unchanged.
WITH batches AS (
  SELECT DISTINCT filedate, lower(rtrim(accountname)) AS account_key FROM breakout_requests
  WHERE filedate IS NOT NULL AND accountname IS NOT NULL
), candidates AS (
  SELECT s.* FROM shop_sales s JOIN batches b
    ON s.filedate = b.filedate AND lower(rtrim(s.accountname)) = b.account_key
  WHERE contains(lower(s.product_title), 'bundle') AND s.variant_title IS NOT NULL
), refused AS (
  SELECT DISTINCT filedate, lower(rtrim(accountname)) AS account_key FROM candidates
  WHERE length(product_id) > 255 OR length(variant_id) > 255 OR length(variant_title) > 255
     OR length(product_title) > 255 OR length(accountname) > 255
), parents AS (
  SELECT * FROM candidates c WHERE NOT EXISTS (
    SELECT 1 FROM refused r WHERE r.filedate = c.filedate AND r.account_key = lower(rtrim(c.accountname)))
), lines AS (
  SELECT lower(rtrim(b.bundle_upc)) AS k, i.bundle_item_upc, i.bundle_item_name, i.bundle_item_price
  FROM bundle b JOIN bundle_item i ON i.bundle_id = b.bundle_id
  JOIN bundle_distributor d ON d.bundle_id = b.bundle_id
), replaced AS (
  SELECT * FROM parents p WHERE TRUE
), c AS (
  SELECT
    p.recordseq AS parent_recordseq,
    p.filedate,
    p.accountname,
    p."day",
    p.adjustment,
    p.cancelled,
    p.financial_status,
    p.fulfillment_status,
    p.order_id,
    p.order_name,
    p.sale_kind,
    p.sale_line_type,
    p.billing_city,
    p.billing_company,
    p.billing_region,
    p.billing_country,
    p.product_id,
    l.bundle_item_price AS product_price,
    l.bundle_item_name AS product_title,
    p.product_type,
    p.product_vendor,
    l.bundle_item_upc AS variant_id,
    p.variant_sku,
    p.variant_title,
    p.shipping_city,
    p.shipping_region,
    p.shipping_country,
    p.referrer_host,
    p.referrer_name,
    p.referrer_path,
    p.referrer_source,
    p.referrer_url,
    l.bundle_item_price AS total_sales,
    p.discounts,
    l.bundle_item_price AS gross_sales,
    l.bundle_item_price AS net_sales,
    p."orders",
    p."returns",
    p.shipping,
    p.taxes,
    p.net_quantity,
    p.ordered_item_quantity,
    p.returned_item_quantity,
    l.bundle_item_upc AS fix_upc,
    p.distributorid,
    p.createdate,
    p.createuser,
    p.jobnumber,
    p.formattypeid,
    p.countryid,
    p.albumid,
    p.new_variant_sku
  FROM replaced p LEFT JOIN lines l ON lower(rtrim(p.product_id)) = l.k
), n AS (
  SELECT *, (SELECT COALESCE(MAX(recordseq), 0) FROM shop_sales)
            + row_number() OVER (ORDER BY parent_recordseq NULLS FIRST, variant_id NULLS FIRST,
                                          product_title NULLS FIRST, net_sales NULLS FIRST) AS recordseq
  FROM c
)
SELECT recordseq, filedate, accountname, "day", adjustment, cancelled, financial_status, fulfillment_status, order_id, order_name, sale_kind, sale_line_type, billing_city, billing_company, billing_region, billing_country, product_id, product_price, product_title, product_type, product_vendor, variant_id, variant_sku, variant_title, shipping_city, shipping_region, shipping_country, referrer_host, referrer_name, referrer_path, referrer_source, referrer_url, total_sales, discounts, gross_sales, net_sales, "orders", "returns", shipping, taxes, net_quantity, ordered_item_quantity, returned_item_quantity, fix_upc, distributorid, createdate, createuser, jobnumber, formattypeid, countryid, albumid, new_variant_sku FROM shop_sales s
WHERE NOT EXISTS (SELECT 1 FROM replaced p WHERE p.recordseq = s.recordseq AND p.filedate = s.filedate
  AND lower(rtrim(p.accountname)) = lower(rtrim(s.accountname))
  AND contains(lower(s.product_title), 'bundle') AND s.variant_title IS NOT NULL)
UNION ALL
SELECT recordseq, filedate, accountname, "day", adjustment, cancelled, financial_status, fulfillment_status, order_id, order_name, sale_kind, sale_line_type, billing_city, billing_company, billing_region, billing_country, product_id, product_price, product_title, product_type, product_vendor, variant_id, variant_sku, variant_title, shipping_city, shipping_region, shipping_country, referrer_host, referrer_name, referrer_path, referrer_source, referrer_url, total_sales, discounts, gross_sales, net_sales, "orders", "returns", shipping, taxes, net_quantity, ordered_item_quantity, returned_item_quantity, fix_upc, distributorid, createdate, createuser, jobnumber, formattypeid, countryid, albumid, new_variant_sku FROM n
