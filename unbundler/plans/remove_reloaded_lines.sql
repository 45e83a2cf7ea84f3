-- Sales lines without those that repeat an earlier loaded line in all but id and load time.
SELECT * FROM shop_sales s
QUALIFY COALESCE(createdate, TIMESTAMP '0001-01-01') = MIN(COALESCE(createdate, TIMESTAMP '0001-01-01')) OVER (
  PARTITION BY struct_update(s, recordseq := NULL, createdate := NULL)
)
