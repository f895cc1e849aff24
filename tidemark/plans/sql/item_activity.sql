-- Per item, distinct customer ids and stock item keys over the literal three-way join.
SELECT i.i_item_sk, i.i_product_name, count(DISTINCT c.c_customer_id) AS num_order,
       count(DISTINCT v.inv_item_sk) AS num_inventory
FROM item i JOIN inventory v ON i.i_item_sk = v.inv_item_sk JOIN customer_feed c ON i.i_item_sk = c.c_customer_sk
GROUP BY 1, 2
