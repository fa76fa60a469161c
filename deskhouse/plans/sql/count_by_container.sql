-- Rows per stored container number.
SELECT container_number, count(*) AS count FROM export_nw GROUP BY container_number
