-- First and last date of ws_sold_date_sk found in the calendar, and rows outside it.
SELECT (SELECT cal_dt FROM date_dim WHERE d_date_sk = (SELECT min(ws_sold_date_sk) FROM web_sales JOIN date_dim ON ws_sold_date_sk = d_date_sk)) AS first_date,
       (SELECT cal_dt FROM date_dim WHERE d_date_sk = (SELECT max(ws_sold_date_sk) FROM web_sales JOIN date_dim ON ws_sold_date_sk = d_date_sk)) AS last_date,
       (SELECT count(*) FROM web_sales WHERE ws_sold_date_sk IS NULL OR ws_sold_date_sk NOT IN (SELECT d_date_sk FROM date_dim)) AS outside_calendar
