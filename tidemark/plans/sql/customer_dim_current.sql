-- Open history versions with address, demographics, household and income band.
SELECT h.c_customer_sk, h.c_customer_id, h.c_salutation, h.c_first_name, h.c_last_name, h.c_preferred_cust_flag,
       h.c_birth_day, h.c_birth_month, h.c_birth_year, h.c_birth_country, h.c_login, h.c_email_address,
       h.c_current_cdemo_sk, h.c_current_hdemo_sk, h.c_current_addr_sk, h.c_first_sales_date_sk,
       h.c_first_shipto_date_sk, h.c_last_review_date_sk,
       a.ca_street_name, a.ca_suite_number, a.ca_state, a.ca_location_type, a.ca_country, a.ca_address_id,
       a.ca_county, a.ca_street_number, a.ca_zip, a.ca_city, a.ca_gmt_offset,
       cd.cd_dep_employed_count, cd.cd_dep_count, cd.cd_credit_rating, cd.cd_education_status,
       cd.cd_purchase_estimate, cd.cd_marital_status, cd.cd_dep_college_count, cd.cd_gender,
       hd.hd_buy_potential, hd.hd_dep_count, hd.hd_vehicle_count, hd.hd_income_band_sk,
       ib.ib_lower_bound, ib.ib_upper_bound, h.start_date, h.end_date
FROM ({{customer_history_scd2}}) h
LEFT JOIN customer_address a ON h.c_current_addr_sk = a.ca_address_sk
LEFT JOIN customer_demographics cd ON h.c_current_cdemo_sk = cd.cd_demo_sk
LEFT JOIN household_demographics hd ON h.c_current_hdemo_sk = hd.hd_demo_sk
LEFT JOIN income_band ib ON hd.hd_income_band_sk = ib.ib_income_band_sk
WHERE h.end_date IS NULL
