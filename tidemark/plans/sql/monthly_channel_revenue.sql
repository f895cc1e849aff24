-- Usable lines per channel and calendar month.
SELECT channel, year(d.cal_dt) AS cal_year, month(d.cal_dt) AS cal_month, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amt) AS DECIMAL(18,2)) AS sales_amt,
       CAST(sum(net_profit) AS DECIMAL(18,2)) AS net_profit
FROM ({{parts/usable_sales_lines}}) l JOIN date_dim d ON l.sold_date_sk = d.d_date_sk GROUP BY 1, 2, 3
