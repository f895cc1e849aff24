-- Daily fact from the lines the mark rule counts: dated at or after the largest date of earlier load days.
WITH l AS (SELECT *, CAST(loaded_at AS DATE) AS load_day FROM ({{parts/usable_sales_lines}})),
days AS (SELECT load_day, max(sold_date_sk) AS day_max FROM l GROUP BY 1),
marks AS (SELECT a.load_day, (SELECT max(b.day_max) FROM days b WHERE b.load_day < a.load_day) AS mark FROM days a),
counted AS (SELECT l.* FROM l JOIN marks m ON l.load_day = m.load_day WHERE m.mark IS NULL OR l.sold_date_sk >= m.mark)
SELECT c.warehouse_sk, c.item_sk, c.sold_date_sk, max(d.wk_num) AS sold_wk_num, max(d.yr_num) AS sold_yr_num,
       CAST(sum(quantity) AS BIGINT) AS daily_qnt, CAST(sum(sales_amt) AS DECIMAL(18,2)) AS daily_sales_amt,
       CAST(sum(net_profit) AS DECIMAL(18,2)) AS daily_net_profit
FROM counted c LEFT JOIN date_dim d ON c.sold_date_sk = d.d_date_sk GROUP BY 1, 2, 3
