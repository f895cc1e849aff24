-- First hundred calendar days.
SELECT cal_dt, d_date_sk FROM date_dim ORDER BY cal_dt, d_date_sk LIMIT 100
