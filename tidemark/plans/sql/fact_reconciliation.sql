-- Totals of usable lines, the daily fact and the weekly fact.
WITH l AS (SELECT sum(quantity) AS q, sum(sales_amt) AS a, sum(net_profit) AS p FROM ({{parts/usable_sales_lines}})),
d AS (SELECT sum(daily_qnt) AS q, sum(daily_sales_amt) AS a, sum(daily_net_profit) AS p FROM ({{daily_sales_full}})),
w AS (SELECT sum(sum_qty_wk) AS q, sum(sum_amt_wk) AS a, sum(sum_profit_wk) AS p FROM ({{weekly_sales_inventory}}))
SELECT 'quantity' AS measure, CAST(l.q AS DECIMAL(18,2)) AS lines_total, CAST(d.q AS DECIMAL(18,2)) AS daily_total,
       CAST(w.q AS DECIMAL(18,2)) AS weekly_total, l.q = d.q AS daily_matches FROM l, d, w
UNION ALL
SELECT 'amount', CAST(l.a AS DECIMAL(18,2)), CAST(d.a AS DECIMAL(18,2)), CAST(w.a AS DECIMAL(18,2)), l.a = d.a FROM l, d, w
UNION ALL
SELECT 'profit', CAST(l.p AS DECIMAL(18,2)), CAST(d.p AS DECIMAL(18,2)), CAST(w.p AS DECIMAL(18,2)), l.p = d.p FROM l, d, w
