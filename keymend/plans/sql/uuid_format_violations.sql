SELECT id, uuid,
       CASE WHEN regexp_full_match(uuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'dashed'
            WHEN regexp_full_match(uuid, '[0-9a-fA-F]{32}') THEN 'upper'
            ELSE 'other' END AS form
FROM uuid_mapping
WHERE uuid IS NOT NULL AND NOT regexp_full_match(uuid, '[0-9a-f]{32}')
