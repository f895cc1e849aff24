-- Distinct rows of customers having more than one distinct row in an extract.
WITH d AS (SELECT DISTINCT * FROM customer_feed),
n AS (SELECT c_customer_sk, extract_date, count(*) AS distinct_rows FROM d GROUP BY 1, 2 HAVING count(*) > 1)
SELECT d.extract_date, d.c_customer_sk, d.c_customer_id, d.c_salutation, d.c_first_name, d.c_last_name,
       d.c_preferred_cust_flag, d.c_birth_day, d.c_birth_month, d.c_birth_year, d.c_birth_country, d.c_login,
       d.c_email_address, d.c_current_cdemo_sk, d.c_current_hdemo_sk, d.c_current_addr_sk, d.c_first_sales_date_sk,
       d.c_first_shipto_date_sk, d.c_last_review_date_sk, n.distinct_rows
FROM d JOIN n ON d.c_customer_sk = n.c_customer_sk AND d.extract_date = n.extract_date
