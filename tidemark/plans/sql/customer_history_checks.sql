-- Violation counts of the five history invariants.
WITH h AS ({{customer_history_scd2}})
SELECT 'open_versions' AS check_name,
       (SELECT count(*) FROM (SELECT c_customer_sk FROM h GROUP BY 1 HAVING count(*) FILTER (WHERE end_date IS NULL) <> 1)) AS violations
UNION ALL
SELECT 'bad_interval', (SELECT count(*) FROM h WHERE end_date IS NOT NULL AND end_date <= start_date)
UNION ALL
SELECT 'overlap', (SELECT count(*) FROM h a JOIN h b ON a.c_customer_sk = b.c_customer_sk
                   AND (a.start_date < b.start_date OR (a.start_date = b.start_date AND a.end_date IS DISTINCT FROM b.end_date AND a.end_date < b.end_date))
                   AND (a.end_date IS NULL OR b.start_date < a.end_date))
UNION ALL
SELECT 'gap', (SELECT count(*) FROM h a WHERE a.end_date IS NOT NULL AND NOT EXISTS (
                   SELECT 1 FROM h b WHERE b.c_customer_sk = a.c_customer_sk AND b.start_date = a.end_date))
UNION ALL
SELECT 'no_change', (SELECT count(*) FROM h cur JOIN h prev ON prev.c_customer_sk = cur.c_customer_sk AND prev.end_date = cur.start_date
                     WHERE struct_pack(cur.c_customer_id, cur.c_salutation, cur.c_first_name, cur.c_last_name, cur.c_preferred_cust_flag,
                             cur.c_birth_day, cur.c_birth_month, cur.c_birth_year, cur.c_birth_country, cur.c_login, cur.c_email_address,
                             cur.c_current_cdemo_sk, cur.c_current_hdemo_sk, cur.c_current_addr_sk, cur.c_first_sales_date_sk,
                             cur.c_first_shipto_date_sk, cur.c_last_review_date_sk)
                       IS NOT DISTINCT FROM struct_pack(prev.c_customer_id, prev.c_salutation, prev.c_first_name, prev.c_last_name, prev.c_preferred_cust_flag,
                             prev.c_birth_day, prev.c_birth_month, prev.c_birth_year, prev.c_birth_country, prev.c_login, prev.c_email_address,
                             prev.c_current_cdemo_sk, prev.c_current_hdemo_sk, prev.c_current_addr_sk, prev.c_first_sales_date_sk,
                             prev.c_first_shipto_date_sk, prev.c_last_review_date_sk))
