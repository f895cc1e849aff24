-- Ten items with the largest amount per calendar week.
SELECT sold_wk_sk, yr_num, wk_num, sales_rank, item_sk, sales_amt FROM (
  SELECT w.sold_wk_sk, max(w.yr_num) AS yr_num, max(w.wk_num) AS wk_num, l.item_sk,
         CAST(sum(l.sales_amt) AS DECIMAL(18,2)) AS sales_amt,
         row_number() OVER (PARTITION BY w.sold_wk_sk ORDER BY sum(l.sales_amt) DESC, l.item_sk) AS sales_rank
  FROM ({{parts/usable_sales_lines}}) l JOIN ({{parts/calendar_weeks}}) w ON l.sold_date_sk = w.d_date_sk
  WHERE l.item_sk IS NOT NULL GROUP BY w.sold_wk_sk, l.item_sk)
WHERE sales_rank <= 10
