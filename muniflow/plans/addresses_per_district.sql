-- District names as the district reload numbers them: 1 + position by (file, record).
WITH districts AS (
  SELECT row_number() OVER (ORDER BY source_file, record_no) AS id,
         array_to_string(list_transform(range(0, octet_length(bezeich)), lambda i: chr(('0x' || substr(hex(bezeich), 2 * i + 1, 2))::INTEGER)), '') AS name
  FROM district_records
),
-- Violations that reject a whole address file.
violations AS (
  SELECT source_file, line_no, 'nba' AS field, 'width' AS rule, nba AS value FROM address_lines WHERE length(rtrim(nba)) > 1
  UNION ALL SELECT source_file, line_no, 'oi' AS field, 'width' AS rule, oi AS value FROM address_lines WHERE length(rtrim(oi)) > 16
  UNION ALL SELECT source_file, line_no, 'qua' AS field, 'width' AS rule, qua AS value FROM address_lines WHERE length(rtrim(qua)) > 1
  UNION ALL SELECT source_file, line_no, 'lan' AS field, 'width' AS rule, lan AS value FROM address_lines WHERE length(rtrim(lan)) > 2
  UNION ALL SELECT source_file, line_no, 'rbz' AS field, 'width' AS rule, rbz AS value FROM address_lines WHERE length(rtrim(rbz)) > 1
  UNION ALL SELECT source_file, line_no, 'krs' AS field, 'width' AS rule, krs AS value FROM address_lines WHERE length(rtrim(krs)) > 2
  UNION ALL SELECT source_file, line_no, 'gmd' AS field, 'width' AS rule, gmd AS value FROM address_lines WHERE length(rtrim(gmd)) > 3
  UNION ALL SELECT source_file, line_no, 'ott' AS field, 'width' AS rule, ott AS value FROM address_lines WHERE length(rtrim(ott)) > 4
  UNION ALL SELECT source_file, line_no, 'sss' AS field, 'width' AS rule, sss AS value FROM address_lines WHERE length(rtrim(sss)) > 5
  UNION ALL SELECT source_file, line_no, 'hnr' AS field, 'width' AS rule, hnr AS value FROM address_lines WHERE length(rtrim(hnr)) > 100
  UNION ALL SELECT source_file, line_no, 'adz' AS field, 'width' AS rule, adz AS value FROM address_lines WHERE length(rtrim(adz)) > 100
  UNION ALL SELECT source_file, line_no, 'eee' AS field, 'width' AS rule, eee AS value FROM address_lines WHERE length(rtrim(eee)) > 12
  UNION ALL SELECT source_file, line_no, 'nnn' AS field, 'width' AS rule, nnn AS value FROM address_lines WHERE length(rtrim(nnn)) > 12
  UNION ALL SELECT source_file, line_no, 'stn' AS field, 'width' AS rule, stn AS value FROM address_lines WHERE length(rtrim(stn)) > 255
  UNION ALL SELECT source_file, line_no, 'plz' AS field, 'width' AS rule, plz AS value FROM address_lines WHERE length(rtrim(plz)) > 5
  UNION ALL SELECT source_file, line_no, 'onm' AS field, 'width' AS rule, onm AS value FROM address_lines WHERE length(rtrim(onm)) > 255
  UNION ALL SELECT source_file, line_no, 'zon' AS field, 'width' AS rule, zon AS value FROM address_lines WHERE length(rtrim(zon)) > 255
  UNION ALL SELECT source_file, line_no, 'pot' AS field, 'width' AS rule, pot AS value FROM address_lines WHERE length(rtrim(pot)) > 255
  UNION ALL SELECT source_file, line_no, 'str' AS field, 'width' AS rule, str AS value FROM address_lines WHERE length(rtrim(str)) > 255
  UNION ALL SELECT source_file, line_no, 'void' AS field, 'width' AS rule, void AS value FROM address_lines WHERE length(rtrim(void)) > 1
  UNION ALL SELECT source_file, line_no, 'hnr', 'house_number', hnr FROM address_lines
  WHERE onm IS NOT NULL AND stn IS NOT NULL AND hnr IS NOT NULL
    AND pot IN (SELECT name FROM districts)
    AND NOT (regexp_full_match(hnr, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(hnr) AS INTEGER) IS NOT NULL)
),
accepted AS (
  SELECT * FROM address_lines WHERE source_file NOT IN (SELECT source_file FROM violations)
),
joined AS (
  SELECT a.*, d.id AS district_id FROM accepted a JOIN districts d ON a.pot = d.name WHERE a.onm IS NOT NULL
),
streets AS (
  SELECT row_number() OVER (ORDER BY name NULLS LAST, district_id) AS id, name, district_id
  FROM (SELECT DISTINCT stn AS name, district_id FROM joined)
),
points AS (
  SELECT j.*, TRY_CAST(trim(hnr) AS INTEGER) AS house_number, adz AS suffix,
         CASE WHEN CASE WHEN regexp_full_match(replace(trim(eee), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(trim(eee), ',', '.') AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(replace(trim(nnn), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(trim(nnn), ',', '.') AS DOUBLE) END IS NOT NULL
              THEN CASE WHEN regexp_full_match(replace(trim(eee), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(trim(eee), ',', '.') AS DOUBLE) END - 33000000 END AS x,
         CASE WHEN CASE WHEN regexp_full_match(replace(trim(eee), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(trim(eee), ',', '.') AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(replace(trim(nnn), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(trim(nnn), ',', '.') AS DOUBLE) END IS NOT NULL
              THEN CASE WHEN regexp_full_match(replace(trim(nnn), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(trim(nnn), ',', '.') AS DOUBLE) END END AS y
  FROM joined j WHERE stn IS NOT NULL
),
numbered AS (
  SELECT row_number() OVER (ORDER BY street_id, house_number NULLS LAST, suffix NULLS FIRST, x NULLS LAST, y NULLS LAST) AS id,
         street_id, house_number, suffix, x, y
  FROM (SELECT s.id AS street_id, p.house_number, p.suffix, p.x, p.y FROM points p JOIN streets s ON p.stn = s.name AND p.district_id = s.district_id)
)
SELECT d.id AS district_id, d.name,
       coalesce(a.addresses, 0) AS addresses, coalesce(a.with_point, 0) AS with_point, coalesce(a.streets, 0) AS streets
FROM districts d LEFT JOIN (
  SELECT s.district_id, count(*) AS addresses, count(n.x) AS with_point, count(DISTINCT n.street_id) AS streets
  FROM numbered n JOIN streets s ON s.id = n.street_id GROUP BY s.district_id
) a ON a.district_id = d.id
