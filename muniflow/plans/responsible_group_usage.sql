-- Live and deleted categories, links and contexts per group key.
WITH l AS (
  SELECT category_id, split_part(group_ref, ';', 1) AS group_key,
         CASE WHEN contains(group_ref, ';') THEN substr(group_ref, strpos(group_ref, ';') + 1) END AS context
  FROM category_links
)
SELECT l.group_key,
       count(DISTINCT CASE WHEN s.id IS NOT NULL AND NOT coalesce(s.deleted, false) THEN l.category_id END) AS live_categories,
       count(DISTINCT CASE WHEN s.id IS NOT NULL AND coalesce(s.deleted, false) THEN l.category_id END) AS deleted_categories,
       count(*) AS links, count(DISTINCT l.context) AS contexts
FROM l LEFT JOIN category_store s ON s.id = l.category_id
GROUP BY l.group_key
