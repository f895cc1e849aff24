-- Days and week numbers on which item 1 was counted.
SELECT DISTINCT d.cal_dt, d.wk_num FROM inventory i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk
WHERE i.inv_item_sk = 1
