-- Usable lines per cleaned item category.
SELECT CASE WHEN trim(lower(i.i_category)) = '' THEN NULL ELSE trim(lower(i.i_category)) END AS category,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amt) AS DECIMAL(18,2)) AS sales_amt,
       count(DISTINCT item_sk) AS items
FROM ({{parts/usable_sales_lines}}) l LEFT JOIN item i ON l.item_sk = i.i_item_sk GROUP BY 1
