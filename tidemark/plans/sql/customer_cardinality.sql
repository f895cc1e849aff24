-- Distinct customers in the feed.
SELECT count(DISTINCT c_customer_sk) AS individual_customers, count(*) AS feed_rows FROM customer_feed
