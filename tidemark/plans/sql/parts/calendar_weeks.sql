SELECT d.d_date_sk, d.cal_dt, d.yr_num, d.wk_num, s.d_date_sk AS sold_wk_sk
FROM date_dim d JOIN date_dim s ON s.yr_num = d.yr_num AND s.wk_num = d.wk_num AND s.day_of_wk_num = 0
