-- Catalog and web amounts per item and the web share.
SELECT item_sk, catalog_amt, web_amt,
       CASE WHEN catalog_amt + web_amt <> 0 THEN CAST(web_amt AS DOUBLE) / CAST(catalog_amt + web_amt AS DOUBLE) END AS web_share
FROM (SELECT item_sk,
             CAST(coalesce(sum(sales_amt) FILTER (WHERE channel = 'catalog'), 0) AS DECIMAL(18,2)) AS catalog_amt,
             CAST(coalesce(sum(sales_amt) FILTER (WHERE channel = 'web'), 0) AS DECIMAL(18,2)) AS web_amt
      FROM ({{parts/usable_sales_lines}}) WHERE item_sk IS NOT NULL GROUP BY 1)
