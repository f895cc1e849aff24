-- Daily rows where the incremental fact and a full rebuild differ.
SELECT coalesce(f.warehouse_sk, i.warehouse_sk) AS warehouse_sk, coalesce(f.item_sk, i.item_sk) AS item_sk,
       coalesce(f.sold_date_sk, i.sold_date_sk) AS sold_date_sk, f.daily_qnt AS full_qnt, i.daily_qnt AS incr_qnt,
       f.daily_sales_amt AS full_amt, i.daily_sales_amt AS incr_amt, f.daily_net_profit AS full_profit,
       i.daily_net_profit AS incr_profit
FROM ({{daily_sales_full}}) f FULL OUTER JOIN ({{daily_sales_incremental_replay}}) i
  ON f.warehouse_sk IS NOT DISTINCT FROM i.warehouse_sk AND f.item_sk IS NOT DISTINCT FROM i.item_sk
 AND f.sold_date_sk = i.sold_date_sk
WHERE f.sold_date_sk IS NULL OR i.sold_date_sk IS NULL OR f.daily_qnt IS DISTINCT FROM i.daily_qnt
   OR f.daily_sales_amt IS DISTINCT FROM i.daily_sales_amt OR f.daily_net_profit IS DISTINCT FROM i.daily_net_profit
