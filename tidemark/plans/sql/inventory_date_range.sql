-- First and last date of inv_date_sk found in the calendar, and rows outside it.
SELECT (SELECT cal_dt FROM date_dim WHERE d_date_sk = (SELECT min(inv_date_sk) FROM inventory JOIN date_dim ON inv_date_sk = d_date_sk)) AS first_date,
       (SELECT cal_dt FROM date_dim WHERE d_date_sk = (SELECT max(inv_date_sk) FROM inventory JOIN date_dim ON inv_date_sk = d_date_sk)) AS last_date,
       (SELECT count(*) FROM inventory WHERE inv_date_sk IS NULL OR inv_date_sk NOT IN (SELECT d_date_sk FROM date_dim)) AS outside_calendar
