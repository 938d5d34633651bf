-- Groups of distinct lines whose 20 fields are equal, null equal to null.
WITH l AS (SELECT DISTINCT ON (source_file, line_no) * FROM address_lines)
SELECT arg_min(source_file, (source_file, line_no)) AS first_source_file,
       arg_min(line_no, (source_file, line_no)) AS first_line_no,
       any_value(oi) AS oi, count(*) AS lines, count(DISTINCT source_file) AS files
FROM l GROUP BY nba, oi, qua, lan, rbz, krs, gmd, ott, sss, hnr, adz, eee, nnn, stn, plz, onm, zon, pot, str, void HAVING count(*) >= 2
