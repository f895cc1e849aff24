-- Per day, the usable lines dated below the mark left by earlier load days.
WITH l AS (SELECT *, CAST(loaded_at AS DATE) AS load_day FROM ({{parts/usable_sales_lines}})),
days AS (SELECT load_day, max(sold_date_sk) AS day_max FROM l GROUP BY 1),
marks AS (SELECT a.load_day, (SELECT max(b.day_max) FROM days b WHERE b.load_day < a.load_day) AS mark FROM days a)
SELECT l.sold_date_sk, any_value(d.wk_num) AS sold_wk_num, any_value(d.yr_num) AS sold_yr_num, count(*) AS lines,
       sum(quantity) AS qty_added, sum(sales_amt) AS amt_added, sum(net_profit) AS profit_added
FROM l JOIN marks m ON l.load_day = m.load_day LEFT JOIN date_dim d ON d.d_date_sk = l.sold_date_sk
WHERE l.sold_date_sk < m.mark GROUP BY l.sold_date_sk
