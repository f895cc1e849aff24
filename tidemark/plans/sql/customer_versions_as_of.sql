-- History versions valid at 2003-01-05 00:00.
SELECT * FROM ({{customer_history_scd2}})
WHERE start_date <= TIMESTAMP '2003-01-05 00:00:00'
  AND (end_date IS NULL OR end_date > TIMESTAMP '2003-01-05 00:00:00')
