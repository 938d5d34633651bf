-- Point of every distinct address line; both coordinates null when either is missing.
WITH l AS (SELECT DISTINCT ON (source_file, line_no) * FROM address_lines),
c AS (SELECT source_file, line_no, CASE WHEN regexp_full_match(replace(trim(eee), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(trim(eee), ',', '.') AS DOUBLE) END - 33000000 AS x, CASE WHEN regexp_full_match(replace(trim(nnn), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(trim(nnn), ',', '.') AS DOUBLE) END AS y FROM l)
SELECT source_file, line_no,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN x END AS x,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN y END AS y
FROM c
