WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
), pr AS (
  SELECT uuid, name, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM profiles
)
SELECT m.id, m.uuid, m.name, pr.name AS profile_name
FROM m JOIN pr ON m.uuid = pr.uuid
WHERE pr.fn IS DISTINCT FROM m.fn
