-- Children of the default batch numbered after the largest sales id.
WITH parents AS (
  SELECT * FROM shop_sales
  WHERE filedate = DATE '2019-11-22' AND lower(rtrim(accountname)) = 'kestrel sound'
    AND contains(lower(product_title), 'bundle') AND variant_title IS NOT NULL
), lines AS (
  SELECT lower(rtrim(b.bundle_upc)) AS k, i.bundle_item_upc, i.bundle_item_name, i.bundle_item_price
  FROM bundle b JOIN bundle_item i ON i.bundle_id = b.bundle_id
  JOIN bundle_distributor d ON d.bundle_id = b.bundle_id
), c AS (
  SELECT p.recordseq AS parent_recordseq, l.bundle_item_upc AS variant_id,
         l.bundle_item_name AS product_title, l.bundle_item_price AS net_sales
  FROM parents p LEFT JOIN lines l ON lower(rtrim(p.product_id)) = l.k
)
SELECT *, (SELECT COALESCE(MAX(recordseq), 0) FROM shop_sales)
          + row_number() OVER (ORDER BY parent_recordseq NULLS FIRST, variant_id NULLS FIRST,
                                        product_title NULLS FIRST, net_sales NULLS FIRST) AS recordseq
FROM c
