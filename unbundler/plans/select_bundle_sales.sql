-- Parents of batch (2019-11-22, 'Kestrel Sound'): bundle title in any case, variant present.
SELECT * FROM shop_sales
WHERE filedate = DATE '2019-11-22'
  AND lower(rtrim(accountname)) = lower(rtrim('Kestrel Sound'))
  AND contains(lower(product_title), 'bundle')
  AND variant_title IS NOT NULL
