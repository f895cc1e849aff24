-- Type-2 history: a version starts where a customer's clean row of a day differs from its previous clean row.
WITH d AS (
    SELECT DISTINCT * FROM customer_feed
), clean AS (
    SELECT * FROM d WHERE (c_customer_sk, extract_date) IN (
        SELECT (c_customer_sk, extract_date) FROM d GROUP BY 1 HAVING count(*) = 1)
), marked AS (
    SELECT *, lag(struct_pack(c_customer_id, c_salutation, c_first_name, c_last_name, c_preferred_cust_flag,
                c_birth_day, c_birth_month, c_birth_year, c_birth_country, c_login, c_email_address,
                c_current_cdemo_sk, c_current_hdemo_sk, c_current_addr_sk, c_first_sales_date_sk,
                c_first_shipto_date_sk, c_last_review_date_sk))
              OVER (PARTITION BY c_customer_sk ORDER BY extract_date) AS prev,
              struct_pack(c_customer_id, c_salutation, c_first_name, c_last_name, c_preferred_cust_flag,
                c_birth_day, c_birth_month, c_birth_year, c_birth_country, c_login, c_email_address,
                c_current_cdemo_sk, c_current_hdemo_sk, c_current_addr_sk, c_first_sales_date_sk,
                c_first_shipto_date_sk, c_last_review_date_sk) AS cur
    FROM clean
), starts AS (
    SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM cur
)
SELECT c_customer_sk, c_customer_id, c_salutation, c_first_name, c_last_name, c_preferred_cust_flag,
       c_birth_day, c_birth_month, c_birth_year, c_birth_country, c_login, c_email_address,
       c_current_cdemo_sk, c_current_hdemo_sk, c_current_addr_sk, c_first_sales_date_sk,
       c_first_shipto_date_sk, c_last_review_date_sk,
       CAST(extract_date AS TIMESTAMP) AS start_date,
       CAST(lead(extract_date) OVER (PARTITION BY c_customer_sk ORDER BY extract_date) AS TIMESTAMP) AS end_date
FROM starts
