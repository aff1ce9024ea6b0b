WITH c AS (SELECT id, uuid, lower(replace(uuid, '-', '')) AS canonical FROM uuid_mapping WHERE uuid IS NOT NULL)
SELECT id, uuid, canonical FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(DISTINCT uuid) >= 2)
