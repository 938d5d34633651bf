-- Exact counts; the top 20 by count, ties by name.
SELECT row_number() OVER (ORDER BY rows DESC, stn) AS rank, stn, rows
FROM (SELECT stn, count(*) AS rows FROM address_lines WHERE stn IS NOT NULL GROUP BY stn)
ORDER BY rows DESC, stn LIMIT 20
