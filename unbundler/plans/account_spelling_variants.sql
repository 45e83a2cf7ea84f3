-- Each exact account spelling with its matching key and the number of spellings sharing it.
WITH s AS (SELECT accountname, COUNT(*) AS "rows" FROM shop_sales WHERE accountname IS NOT NULL GROUP BY 1)
SELECT accountname, lower(rtrim(accountname)) AS account_key, "rows",
       COUNT(*) OVER (PARTITION BY lower(rtrim(accountname))) AS spellings
FROM s
