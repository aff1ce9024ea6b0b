SELECT id, count(*) AS rows FROM uuid_mapping GROUP BY id HAVING id IS NULL OR count(*) > 1
