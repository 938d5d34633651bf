-- Ordered (name, context) entries of every subcategory's request or responsible list.
WITH c AS (
  SELECT source_file, line_no, request, responsible,
         regexp_replace(type, '^[\x00\t\n\x0B\f\r ]+|[\x00\t\n\x0B\f\r ]+$', '', 'g') AS type
  FROM category_rows
),
subs AS (SELECT * FROM c WHERE coalesce(type, '') = ''),
l AS (
  SELECT source_file, line_no,
         CASE WHEN request IS NOT NULL AND request <> '' THEN 'request' ELSE 'responsible' END AS source,
         CASE WHEN request IS NOT NULL AND request <> '' THEN request ELSE regexp_replace(responsible, '^[\x00\t\n\x0B\f\r ]+|[\x00\t\n\x0B\f\r ]+$', '', 'g') END AS list
  FROM subs
),
t AS (SELECT *, regexp_replace(list, '(\| ?)+$', '') AS tl FROM l WHERE list IS NOT NULL),
p AS (SELECT source_file, line_no, source, string_split_regex(tl, '\| ?') AS pieces FROM t WHERE tl <> ''),
e AS (
  SELECT source_file, line_no, source, generate_subscripts(pieces, 1) AS entry_no, unnest(pieces) AS piece FROM p
),
entries AS (
  SELECT source_file, line_no, CAST(entry_no AS INTEGER) AS entry_no, source,
         regexp_replace(CASE WHEN contains(piece, ';') THEN split_part(piece, ';', 1) ELSE piece END, '^[\x00\t\n\x0B\f\r ]+|[\x00\t\n\x0B\f\r ]+$', '', 'g') AS name,
         CASE WHEN contains(piece, ';') THEN regexp_extract(piece, '(?s)^[^;]*; ?(.*)$', 1) END AS context
  FROM e
)
SELECT source_file, line_no, entry_no, source, name, context FROM entries
