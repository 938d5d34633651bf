-- Name of the first BEZEICHNUNG in the latest saved answer per (region, request type).
WITH latest AS (
  SELECT region_id, request_id, arg_max(body, (fetched_at, body)) AS body
  FROM org_unit_responses GROUP BY region_id, request_id
),
decoded AS (
  SELECT region_id, request_id,
         array_to_string(list_transform(range(0, octet_length(body)),
                                        lambda i: chr(('0x' || substr(hex(body), 2 * i + 1, 2))::INTEGER)), '') AS text
  FROM latest
),
found AS (
  SELECT region_id, request_id,
         regexp_extract(text, '(?s)<BEZEICHNUNG(?:\s[^>]*)?>(.*?)</BEZEICHNUNG>', 1) AS full_text,
         regexp_matches(text, '(?s)<BEZEICHNUNG(?:\s[^>]*)?>.*?</BEZEICHNUNG>') AS has_full,
         regexp_matches(text, '<BEZEICHNUNG(?:\s[^>]*)?/>') AS has_empty,
         strpos(text, '<BEZEICHNUNG') AS first_tag,
         CASE WHEN regexp_matches(text, '<BEZEICHNUNG(?:\s[^>]*)?/>')
              THEN strpos(text, regexp_extract(text, '<BEZEICHNUNG(?:\s[^>]*)?/>')) END AS first_empty
  FROM decoded
)
SELECT region_id, request_id,
       CASE WHEN has_full AND (first_empty IS NULL OR first_tag < first_empty)
            THEN replace(replace(replace(replace(replace(full_text, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&')
            WHEN has_empty THEN '' END AS name
FROM found
