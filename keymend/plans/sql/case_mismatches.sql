WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
), p AS (
  SELECT pid, name, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM players
)
SELECT DISTINCT p.name AS name1, m.name AS name2
FROM p JOIN m ON p.fn = m.fn
WHERE p.name IS NOT NULL AND m.name IS NOT NULL AND p.name <> m.name
