-- First and last date of cs_sold_date_sk found in the calendar, and rows outside it.
SELECT (SELECT cal_dt FROM date_dim WHERE d_date_sk = (SELECT min(cs_sold_date_sk) FROM catalog_sales JOIN date_dim ON cs_sold_date_sk = d_date_sk)) AS first_date,
       (SELECT cal_dt FROM date_dim WHERE d_date_sk = (SELECT max(cs_sold_date_sk) FROM catalog_sales JOIN date_dim ON cs_sold_date_sk = d_date_sk)) AS last_date,
       (SELECT count(*) FROM catalog_sales WHERE cs_sold_date_sk IS NULL OR cs_sold_date_sk NOT IN (SELECT d_date_sk FROM date_dim)) AS outside_calendar
