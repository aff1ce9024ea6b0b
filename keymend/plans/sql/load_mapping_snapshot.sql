SELECT * FROM uuid_mapping
WHERE id IS NOT NULL AND id IN (SELECT id FROM uuid_mapping GROUP BY id HAVING count(*) = 1)
