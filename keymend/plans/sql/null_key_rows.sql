SELECT id, uuid, name,
       CASE WHEN uuid IS NULL AND name IS NULL THEN 'both' WHEN uuid IS NULL THEN 'uuid' ELSE 'name' END AS missing
FROM uuid_mapping WHERE uuid IS NULL OR name IS NULL
