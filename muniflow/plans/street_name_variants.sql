-- Spellings that share a normal form (case, blanks, 'str.').
WITH n AS (
  SELECT stn, regexp_replace(regexp_replace(regexp_replace(lower(stn), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'),
                             'str[.](\s|$)', 'straße\1', 'g') AS normal_name
  FROM address_lines WHERE stn IS NOT NULL
)
SELECT normal_name, list(DISTINCT stn ORDER BY stn) AS spellings, count(*) AS lines
FROM n GROUP BY normal_name HAVING count(DISTINCT stn) >= 2
