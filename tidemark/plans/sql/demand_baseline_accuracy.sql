-- Errors of three simple forecasts on complete weeks that have 52 earlier ones.
WITH p AS (SELECT * FROM ({{weekly_demand_panel}}) WHERE is_complete),
rows AS (
    SELECT now.*, ago.sum_qty_wk AS year_ago FROM p now
    JOIN p ago ON ago.item_sk = now.item_sk AND ago.warehouse_sk = now.warehouse_sk AND ago.sold_wk_sk = now.sold_wk_sk - 364
),
predicted AS (
    SELECT sold_wk_sk, 'last_week' AS method, sum_qty_wk AS actual, qty_prev_1 AS guess FROM rows
    UNION ALL SELECT sold_wk_sk, 'mean_4_weeks', sum_qty_wk, avg_qty_prev_4 FROM rows
    UNION ALL SELECT sold_wk_sk, 'year_ago', sum_qty_wk, year_ago FROM rows
)
SELECT sold_wk_sk, method, count(*) AS pairs, sum(actual) AS actual_qty,
       avg(abs(guess - actual)) AS mean_abs_error, avg(guess - actual) AS mean_error
FROM predicted GROUP BY sold_wk_sk, method
