-- Consecutive differing versions of each object.
WITH l AS (SELECT DISTINCT ON (source_file, line_no) * FROM address_lines WHERE oi IS NOT NULL),
v AS (
  SELECT *, lag(nba) OVER w AS p_nba, lag(oi) OVER w AS p_oi, lag(qua) OVER w AS p_qua, lag(lan) OVER w AS p_lan, lag(rbz) OVER w AS p_rbz, lag(krs) OVER w AS p_krs, lag(gmd) OVER w AS p_gmd, lag(ott) OVER w AS p_ott, lag(sss) OVER w AS p_sss, lag(hnr) OVER w AS p_hnr, lag(adz) OVER w AS p_adz, lag(eee) OVER w AS p_eee, lag(nnn) OVER w AS p_nnn, lag(stn) OVER w AS p_stn, lag(plz) OVER w AS p_plz, lag(onm) OVER w AS p_onm, lag(zon) OVER w AS p_zon, lag(pot) OVER w AS p_pot, lag(str) OVER w AS p_str, lag(void) OVER w AS p_void,
         lag(source_file) OVER w AS from_file, lag(line_no) OVER w AS from_line
  FROM l WINDOW w AS (PARTITION BY oi ORDER BY delivered_at, received_at, source_file, line_no)
),
c AS (
  SELECT oi, from_file, from_line, source_file AS to_file, line_no AS to_line,
         list_filter([CASE WHEN nba IS DISTINCT FROM p_nba THEN 'nba' END, CASE WHEN oi IS DISTINCT FROM p_oi THEN 'oi' END, CASE WHEN qua IS DISTINCT FROM p_qua THEN 'qua' END, CASE WHEN lan IS DISTINCT FROM p_lan THEN 'lan' END, CASE WHEN rbz IS DISTINCT FROM p_rbz THEN 'rbz' END, CASE WHEN krs IS DISTINCT FROM p_krs THEN 'krs' END, CASE WHEN gmd IS DISTINCT FROM p_gmd THEN 'gmd' END, CASE WHEN ott IS DISTINCT FROM p_ott THEN 'ott' END, CASE WHEN sss IS DISTINCT FROM p_sss THEN 'sss' END, CASE WHEN hnr IS DISTINCT FROM p_hnr THEN 'hnr' END, CASE WHEN adz IS DISTINCT FROM p_adz THEN 'adz' END, CASE WHEN eee IS DISTINCT FROM p_eee THEN 'eee' END, CASE WHEN nnn IS DISTINCT FROM p_nnn THEN 'nnn' END, CASE WHEN stn IS DISTINCT FROM p_stn THEN 'stn' END, CASE WHEN plz IS DISTINCT FROM p_plz THEN 'plz' END, CASE WHEN onm IS DISTINCT FROM p_onm THEN 'onm' END, CASE WHEN zon IS DISTINCT FROM p_zon THEN 'zon' END, CASE WHEN pot IS DISTINCT FROM p_pot THEN 'pot' END, CASE WHEN str IS DISTINCT FROM p_str THEN 'str' END, CASE WHEN void IS DISTINCT FROM p_void THEN 'void' END], lambda x: x IS NOT NULL) AS changed_fields
  FROM v WHERE from_line IS NOT NULL
)
SELECT * FROM c WHERE len(changed_fields) > 0
