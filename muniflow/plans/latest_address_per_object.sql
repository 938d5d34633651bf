-- Newest version per object by extract time, arrival time, file and line.
SELECT oi, source_file, line_no, delivered_at, hnr, adz, eee, nnn, stn, plz, onm, pot
FROM (
  SELECT *, row_number() OVER (PARTITION BY oi ORDER BY delivered_at DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
  FROM address_lines WHERE oi IS NOT NULL
) WHERE rn = 1
