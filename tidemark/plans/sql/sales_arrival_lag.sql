-- Lines per channel and arrival lag bucket.
SELECT channel, CASE WHEN lag < 0 THEN 'negative' WHEN lag <= 6 THEN CAST(lag AS VARCHAR) WHEN lag <= 13 THEN '7-13'
                     WHEN lag <= 29 THEN '14-29' ELSE '30+' END AS lag_bucket, count(*) AS lines
FROM (SELECT channel, CAST(loaded_at AS DATE) - d.cal_dt AS lag
      FROM ({{parts/all_sales_lines}}) l JOIN date_dim d ON l.sold_date_sk = d.d_date_sk)
GROUP BY 1, 2
