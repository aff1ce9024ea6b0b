WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
), p AS (
  SELECT pid, name, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM players
)
SELECT p.pid, p.name, g.count FROM p
JOIN (SELECT fn, count(*) AS count FROM p WHERE fn IS NOT NULL GROUP BY fn HAVING count(*) >= 2) g ON p.fn = g.fn
