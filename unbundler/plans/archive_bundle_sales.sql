-- Archive summary rows of the default batch's parents, with fixed audit values.
SELECT recordseq, CAST(207 AS INTEGER) AS distributorid, CAST(1 AS INTEGER) AS formattypeid, filedate,
       product_id, variant_id, variant_title AS variant_type, product_title AS description,
       CAST(net_sales AS DECIMAL(18,4)) AS amount, CAST(net_sales AS DECIMAL(18,4)) AS amountusd,
       net_quantity AS quantity, accountname,
       TIMESTAMP '2020-07-10 00:00:00' AS createdate, 'SHOPDW\svc_breakout' AS createuser
FROM shop_sales
WHERE filedate = DATE '2019-11-22'
  AND lower(rtrim(accountname)) = 'kestrel sound'
  AND contains(lower(product_title), 'bundle')
  AND variant_title IS NOT NULL
