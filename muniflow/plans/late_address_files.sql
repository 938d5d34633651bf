-- Files that arrived over a week late or after a newer extract.
WITH f AS (
  SELECT source_file, min(delivered_at) AS delivered_at, min(received_at) AS received_at, count(DISTINCT line_no) AS lines
  FROM address_lines GROUP BY source_file
)
SELECT f.source_file, f.delivered_at, f.received_at,
       epoch_us(f.received_at - f.delivered_at) / 86400000000.0 AS lag_days,
       EXISTS (SELECT 1 FROM f g WHERE g.delivered_at > f.delivered_at AND g.received_at < f.received_at) AS superseded,
       f.lines
FROM f
WHERE epoch_us(f.received_at - f.delivered_at) / 86400000000.0 > 7
   OR EXISTS (SELECT 1 FROM f g WHERE g.delivered_at > f.delivered_at AND g.received_at < f.received_at)
