-- Decoded district names held by two or more records.
WITH districts AS (
  SELECT row_number() OVER (ORDER BY source_file, record_no) AS id, source_file,
         array_to_string(list_transform(range(0, octet_length(bezeich)), lambda i: chr(('0x' || substr(hex(bezeich), 2 * i + 1, 2))::INTEGER)), '') AS name
  FROM district_records
)
SELECT name, list(id ORDER BY id) AS ids, count(DISTINCT source_file) AS files
FROM districts GROUP BY name HAVING count(*) >= 2
