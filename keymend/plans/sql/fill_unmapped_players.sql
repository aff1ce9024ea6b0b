WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
), dl AS (
  SELECT m.id FROM m JOIN (SELECT fu, fn, min(id) AS mi FROM m WHERE fu IS NOT NULL AND fn IS NOT NULL GROUP BY fu, fn) g
    ON m.fu = g.fu AND m.fn = g.fn AND m.id <> g.mi
), nl AS (
  SELECT m.id FROM m JOIN (SELECT fn, min(id) AS mi FROM m WHERE fn IS NOT NULL GROUP BY fn HAVING count(DISTINCT fu) > 1) g
    ON m.fn = g.fn AND m.id <> g.mi
), ul AS (
  SELECT m.id FROM m JOIN (SELECT fu, min(id) AS mi FROM m WHERE fu IS NOT NULL GROUP BY fu HAVING count(DISTINCT fn) > 1) g
    ON m.fu = g.fu AND m.id <> g.mi
), rep AS (
  SELECT * FROM m WHERE id NOT IN (SELECT id FROM dl UNION ALL SELECT id FROM nl UNION ALL SELECT id FROM ul)
), p AS (
  SELECT uuid, name, lower(uuid) AS fu, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn FROM profiles
), open_names AS (
  SELECT DISTINCT lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn FROM players
  WHERE name IS NOT NULL AND lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) NOT IN (SELECT fn FROM rep WHERE fn IS NOT NULL)
), found AS (
  SELECT o.fn, count(p.uuid) AS n, min(p.uuid) AS uuid, min(p.name) AS name, min(p.fu) AS fu
  FROM open_names o LEFT JOIN p ON p.fn = o.fn GROUP BY o.fn
)
SELECT fn AS name_folded,
       CASE WHEN n = 0 THEN 'missing' WHEN n > 1 THEN 'ambiguous'
            WHEN fu IN (SELECT fu FROM rep WHERE fu IS NOT NULL) OR fu IN (SELECT fu FROM p GROUP BY fu HAVING count(*) > 1) THEN 'taken'
            ELSE 'added' END AS status,
       CASE WHEN n = 1 THEN uuid END AS profile_uuid,
       CASE WHEN n = 1 THEN name END AS profile_name
FROM found
