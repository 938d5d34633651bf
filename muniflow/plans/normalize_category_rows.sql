-- Cleaned category rows with the nearest main category above each subcategory.
WITH c AS (
  SELECT source_file, line_no,
         regexp_replace(name, '^[\x00\t\n\x0B\f\r ]+|[\x00\t\n\x0B\f\r ]+$', '', 'g') AS name,
         regexp_replace(type, '^[\x00\t\n\x0B\f\r ]+|[\x00\t\n\x0B\f\r ]+$', '', 'g') AS type,
         regexp_replace(CASE WHEN detail IS NULL OR detail = '' THEN 'keine' ELSE detail END,
                        '^[\x00\t\n\x0B\f\r ]+|[\x00\t\n\x0B\f\r ]+$', '', 'g') AS detail
  FROM category_rows
),
k AS (
  SELECT *, CASE WHEN coalesce(type, '') <> '' THEN 'main' ELSE 'sub' END AS kind FROM c
),
m AS (
  SELECT *, last_value(CASE WHEN kind = 'main' THEN {'line_no': line_no, 'name': name, 'type': type} END IGNORE NULLS)
              OVER (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS main
  FROM k
)
SELECT source_file, line_no, kind, name, type, detail,
       CASE WHEN kind = 'sub' THEN main.line_no END AS main_line_no,
       CASE WHEN kind = 'sub' THEN main.name END AS main_name,
       CASE WHEN kind = 'sub' THEN main.type END AS main_type
FROM m
