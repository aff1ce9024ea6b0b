WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn FROM uuid_mapping
), p AS (
  SELECT uuid, name, lower(uuid) AS fu, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn FROM profiles
), known AS (
  SELECT DISTINCT lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn FROM players WHERE name IS NOT NULL
), deciding AS (
  SELECT * FROM p WHERE fn IN (SELECT fn FROM known)
    AND fn IN (SELECT fn FROM p GROUP BY fn HAVING count(*) = 1)
    AND fu IN (SELECT fu FROM p GROUP BY fu HAVING count(*) = 1)
), winners AS (
  SELECT min(m.id) AS id, d.fn, d.fu FROM m JOIN deciding d ON m.uuid = d.uuid AND m.fn = d.fn GROUP BY d.fn, d.fu
), conflicting AS (
  SELECT * FROM m
  WHERE fn IN (SELECT fn FROM m WHERE fn IS NOT NULL GROUP BY fn HAVING count(*) > 1)
     OR fu IN (SELECT fu FROM m WHERE fu IS NOT NULL GROUP BY fu HAVING count(*) > 1)
), undecided AS (
  SELECT *, CASE WHEN fn IS NULL OR fu IS NULL THEN 1 ELSE row_number() OVER (PARTITION BY fn, fu ORDER BY id) END AS copy
  FROM conflicting
  WHERE coalesce(fn NOT IN (SELECT fn FROM winners), true) AND coalesce(fu NOT IN (SELECT fu FROM winners), true)
), rest AS (
  SELECT * FROM undecided WHERE copy = 1
), review AS (
  SELECT id FROM rest
  WHERE fn IN (SELECT fn FROM rest WHERE fn IS NOT NULL GROUP BY fn HAVING count(*) > 1)
     OR fu IN (SELECT fu FROM rest WHERE fu IS NOT NULL GROUP BY fu HAVING count(*) > 1)
)
SELECT id, id IN (SELECT id FROM winners) AS confirmed,
       CASE WHEN id IN (SELECT id FROM winners) THEN 'keep'
            WHEN id NOT IN (SELECT id FROM rest) THEN 'delete'
            WHEN id IN (SELECT id FROM review) THEN 'review' ELSE 'keep' END AS action
FROM conflicting
