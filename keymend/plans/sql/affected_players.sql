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
), lost AS (
  SELECT fn, count(DISTINCT fu) AS uuids_lost FROM m
  WHERE fn IS NOT NULL AND fu IS NOT NULL AND (fn, fu) NOT IN (SELECT (fn, fu) FROM rep WHERE fn IS NOT NULL AND fu IS NOT NULL)
  GROUP BY fn
)
SELECT p.pid, p.uid, p.name, l.uuids_lost, (SELECT max(r.uuid) FROM rep r WHERE r.fn = l.fn) AS uuid_after
FROM players p JOIN lost l ON lower(regexp_replace(replace(p.name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) = l.fn
