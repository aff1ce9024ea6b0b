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
), rm AS (SELECT id FROM m WHERE id NOT IN (SELECT id FROM rep)
), d AS (
  SELECT id, 'unplanned' AS side FROM (SELECT id FROM rm EXCEPT ALL SELECT id FROM pl)
  UNION ALL
  SELECT id, 'not_removed' FROM (SELECT id FROM pl EXCEPT ALL SELECT id FROM rm)
), u AS (
  SELECT 'uuid' AS k FROM rep WHERE fu IS NOT NULL GROUP BY fu HAVING count(*) > 1
  UNION ALL SELECT 'name' FROM rep WHERE fn IS NOT NULL GROUP BY fn HAVING count(*) > 1
), g AS (
  SELECT 'unplanned' AS gate, (SELECT count(*) FROM d WHERE side = 'unplanned') AS violations
  UNION ALL SELECT 'not_removed', (SELECT count(*) FROM d WHERE side = 'not_removed')
  UNION ALL SELECT 'unique_uuid', (SELECT count(*) FROM u WHERE k = 'uuid')
  UNION ALL SELECT 'unique_name', (SELECT count(*) FROM u WHERE k = 'name')
)
SELECT gate, violations, violations = 0 AS passed FROM g
