WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
), p AS (
  SELECT pid, name, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM players
), dg AS (
  SELECT m.id, m.uuid, m.name FROM m
  WHERE m.fn IS NOT NULL AND m.fn NOT IN (SELECT fn FROM p WHERE fn IS NOT NULL)
)
SELECT id, uuid, name FROM dg
