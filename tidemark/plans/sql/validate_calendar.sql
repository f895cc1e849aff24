-- Calendar rule violations.
SELECT 'repeated_key' AS kind, d_date_sk, NULL::BIGINT AS yr_num, NULL::BIGINT AS wk_num, NULL::DATE AS cal_dt, count(*) AS row_count
FROM date_dim GROUP BY d_date_sk HAVING count(*) > 1
UNION ALL
SELECT 'repeated_date', NULL, NULL, NULL, cal_dt, count(*) FROM date_dim GROUP BY cal_dt HAVING count(*) > 1
UNION ALL
SELECT 'sunday_count', NULL, yr_num, wk_num, NULL, count(*) FILTER (WHERE day_of_wk_num = 0)
FROM date_dim GROUP BY yr_num, wk_num HAVING count(*) FILTER (WHERE day_of_wk_num = 0) <> 1
UNION ALL
SELECT 'day_count', NULL, yr_num, wk_num, NULL, count(*) FROM date_dim GROUP BY yr_num, wk_num HAVING count(*) <> 7
