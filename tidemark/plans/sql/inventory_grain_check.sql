-- Stock rows breaking the daily and weekly grain.
SELECT 'same_day' AS kind, inv_item_sk, inv_warehouse_sk, inv_date_sk AS period_sk, count(*) AS row_count
FROM inventory GROUP BY inv_date_sk, inv_item_sk, inv_warehouse_sk HAVING count(*) > 1
UNION ALL
SELECT 'same_week', inv_item_sk, inv_warehouse_sk, w.sold_wk_sk, count(DISTINCT inv_date_sk)
FROM inventory JOIN ({{parts/calendar_weeks}}) w ON inv_date_sk = w.d_date_sk
GROUP BY inv_item_sk, inv_warehouse_sk, w.sold_wk_sk HAVING count(DISTINCT inv_date_sk) > 1
