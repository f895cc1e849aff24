-- Customers whose tracked value changed, per extract day and attribute.
WITH h AS ({{customer_history_scd2}}),
pairs AS (SELECT cur.*, 
  prev.c_customer_id AS p_c_customer_id,
  prev.c_salutation AS p_c_salutation,
  prev.c_first_name AS p_c_first_name,
  prev.c_last_name AS p_c_last_name,
  prev.c_preferred_cust_flag AS p_c_preferred_cust_flag,
  prev.c_birth_day AS p_c_birth_day,
  prev.c_birth_month AS p_c_birth_month,
  prev.c_birth_year AS p_c_birth_year,
  prev.c_birth_country AS p_c_birth_country,
  prev.c_login AS p_c_login,
  prev.c_email_address AS p_c_email_address,
  prev.c_current_cdemo_sk AS p_c_current_cdemo_sk,
  prev.c_current_hdemo_sk AS p_c_current_hdemo_sk,
  prev.c_current_addr_sk AS p_c_current_addr_sk,
  prev.c_first_sales_date_sk AS p_c_first_sales_date_sk,
  prev.c_first_shipto_date_sk AS p_c_first_shipto_date_sk,
  prev.c_last_review_date_sk AS p_c_last_review_date_sk
  FROM h cur JOIN h prev ON prev.c_customer_sk = cur.c_customer_sk AND prev.end_date = cur.start_date)
SELECT CAST(start_date AS DATE) AS extract_date, attribute, count(*) AS changed_customers FROM (
  SELECT start_date, 'c_customer_id' AS attribute FROM pairs WHERE c_customer_id IS DISTINCT FROM p_c_customer_id
  UNION ALL
  SELECT start_date, 'c_salutation' AS attribute FROM pairs WHERE c_salutation IS DISTINCT FROM p_c_salutation
  UNION ALL
  SELECT start_date, 'c_first_name' AS attribute FROM pairs WHERE c_first_name IS DISTINCT FROM p_c_first_name
  UNION ALL
  SELECT start_date, 'c_last_name' AS attribute FROM pairs WHERE c_last_name IS DISTINCT FROM p_c_last_name
  UNION ALL
  SELECT start_date, 'c_preferred_cust_flag' AS attribute FROM pairs WHERE c_preferred_cust_flag IS DISTINCT FROM p_c_preferred_cust_flag
  UNION ALL
  SELECT start_date, 'c_birth_day' AS attribute FROM pairs WHERE c_birth_day IS DISTINCT FROM p_c_birth_day
  UNION ALL
  SELECT start_date, 'c_birth_month' AS attribute FROM pairs WHERE c_birth_month IS DISTINCT FROM p_c_birth_month
  UNION ALL
  SELECT start_date, 'c_birth_year' AS attribute FROM pairs WHERE c_birth_year IS DISTINCT FROM p_c_birth_year
  UNION ALL
  SELECT start_date, 'c_birth_country' AS attribute FROM pairs WHERE c_birth_country IS DISTINCT FROM p_c_birth_country
  UNION ALL
  SELECT start_date, 'c_login' AS attribute FROM pairs WHERE c_login IS DISTINCT FROM p_c_login
  UNION ALL
  SELECT start_date, 'c_email_address' AS attribute FROM pairs WHERE c_email_address IS DISTINCT FROM p_c_email_address
  UNION ALL
  SELECT start_date, 'c_current_cdemo_sk' AS attribute FROM pairs WHERE c_current_cdemo_sk IS DISTINCT FROM p_c_current_cdemo_sk
  UNION ALL
  SELECT start_date, 'c_current_hdemo_sk' AS attribute FROM pairs WHERE c_current_hdemo_sk IS DISTINCT FROM p_c_current_hdemo_sk
  UNION ALL
  SELECT start_date, 'c_current_addr_sk' AS attribute FROM pairs WHERE c_current_addr_sk IS DISTINCT FROM p_c_current_addr_sk
  UNION ALL
  SELECT start_date, 'c_first_sales_date_sk' AS attribute FROM pairs WHERE c_first_sales_date_sk IS DISTINCT FROM p_c_first_sales_date_sk
  UNION ALL
  SELECT start_date, 'c_first_shipto_date_sk' AS attribute FROM pairs WHERE c_first_shipto_date_sk IS DISTINCT FROM p_c_first_shipto_date_sk
  UNION ALL
  SELECT start_date, 'c_last_review_date_sk' AS attribute FROM pairs WHERE c_last_review_date_sk IS DISTINCT FROM p_c_last_review_date_sk
) GROUP BY 1, 2
