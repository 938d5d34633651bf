-- Stored rows whose parent exists, with the parent's columns.
SELECT c.id, c.name, c.deleted, c.parent_id, p.type AS parent_type, p.name AS parent_name, p.deleted AS parent_deleted
FROM category_store c JOIN category_store p ON c.parent_id = p.id
