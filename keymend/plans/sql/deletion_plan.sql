WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
), nc AS (
  SELECT m.id, m.name, m.uuid, g.count, g.unique_count
  FROM m JOIN (SELECT fn, count(*) AS count, count(DISTINCT fu) AS unique_count
               FROM m WHERE fn IS NOT NULL GROUP BY fn HAVING count(*) > 1) g ON m.fn = g.fn
), uc AS (
  SELECT m.id, m.uuid, m.name, g.count, g.unique_count
  FROM m JOIN (SELECT fu, count(*) AS count, count(DISTINCT fn) AS unique_count
               FROM m WHERE fu IS NOT NULL GROUP BY fu HAVING count(*) > 1) g ON m.fu = g.fu
), us AS (
  SELECT uc.id, uc.uuid, uc.name FROM uc JOIN (SELECT uuid, min(id) AS id FROM uc GROUP BY uuid) w ON uc.id = w.id
), ns AS (
  SELECT nc.id, nc.uuid, nc.name FROM nc JOIN (SELECT name, min(id) AS id FROM nc GROUP BY name) w ON nc.id = w.id
), pl AS (
  SELECT id FROM (SELECT id FROM nc UNION SELECT id FROM uc)
  WHERE id NOT IN (SELECT id FROM us) AND id NOT IN (SELECT id FROM ns)
)
SELECT id FROM pl
