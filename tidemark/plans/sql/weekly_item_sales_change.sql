-- Week-over-week quantity change per item.
WITH g AS (
  SELECT l.item_sk, w.sold_wk_sk, CAST(sum(l.quantity) AS BIGINT) AS qty
  FROM ({{parts/usable_sales_lines}}) l JOIN ({{parts/calendar_weeks}}) w ON l.sold_date_sk = w.d_date_sk
  WHERE l.item_sk IS NOT NULL GROUP BY 1, 2)
SELECT a.item_sk, a.sold_wk_sk, a.qty, b.qty AS prev_qty, a.qty - b.qty AS change
FROM g a LEFT JOIN g b ON b.item_sk = a.item_sk AND b.sold_wk_sk = a.sold_wk_sk - 7
