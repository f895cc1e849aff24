-- Recorded first sale of current customers against the first usable line found.
SELECT c.c_customer_sk, c.c_first_sales_date_sk AS recorded_first_sk, f.actual_first_sk,
       CASE WHEN f.actual_first_sk IS NULL THEN 'no_sales' WHEN c.c_first_sales_date_sk IS NULL THEN 'no_record'
            WHEN c.c_first_sales_date_sk = f.actual_first_sk THEN 'match' ELSE 'differs' END AS status
FROM (SELECT * FROM ({{customer_history_scd2}}) WHERE end_date IS NULL) c
LEFT JOIN (SELECT bill_customer_sk, min(sold_date_sk) AS actual_first_sk FROM ({{parts/usable_sales_lines}})
           GROUP BY 1) f ON f.bill_customer_sk = c.c_customer_sk
