-- Landed files with line and byte counts.
SELECT file_name, count(*) AS line_count, CAST(sum(strlen(line) + 1) AS BIGINT) AS byte_count,
       max(line_number) AS max_line_number
FROM inventory_landing GROUP BY 1
