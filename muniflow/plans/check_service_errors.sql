-- Responses holding an ows:Exception element.
WITH e AS (
  SELECT source_file, typename, fetched_at,
         regexp_extract(body, '(?s)<ows:Exception(?:[\s>/])[^>]*?(?:/>|>.*?</ows:Exception>)') AS exc
  FROM wfs_responses WHERE regexp_matches(body, '<ows:Exception[\s>/]')
)
SELECT source_file, typename, fetched_at,
       CASE WHEN regexp_matches(exc, '^<ows:Exception[^>]*?\sexceptionCode\s*=')
            THEN regexp_extract(exc, '^<ows:Exception[^>]*?\sexceptionCode\s*=\s*"([^"]*)"', 1) END AS exception_code,
       CASE WHEN regexp_matches(exc, '(?s)<ows:ExceptionText(?:\s[^>]*)?>(.*?)</ows:ExceptionText>')
            THEN replace(regexp_extract(exc, '(?s)<ows:ExceptionText(?:\s[^>]*)?>(.*?)</ows:ExceptionText>', 1), '&amp;', '&') END AS message
FROM e
