WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
), p AS (
  SELECT pid, name, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM players
), pr AS (
  SELECT uuid, name, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM profiles
), nc AS (
  SELECT m.id, m.name, m.uuid, g.count, g.unique_count
  FROM m JOIN (SELECT fn, count(*) AS count, count(DISTINCT fu) AS unique_count
               FROM m WHERE fn IS NOT NULL GROUP BY fn HAVING count(*) > 1) g ON m.fn = g.fn
), uc AS (
  SELECT m.id, m.uuid, m.name, g.count, g.unique_count
  FROM m JOIN (SELECT fu, count(*) AS count, count(DISTINCT fn) AS unique_count
               FROM m WHERE fu IS NOT NULL GROUP BY fu HAVING count(*) > 1) g ON m.fu = g.fu
), ak AS (
  SELECT DISTINCT 'uuid' AS key_kind, uuid AS key_value FROM (SELECT uuid FROM nc UNION ALL SELECT uuid FROM uc) WHERE uuid IS NOT NULL
  UNION
  SELECT DISTINCT 'name', name FROM (SELECT name FROM nc UNION ALL SELECT name FROM uc) WHERE name IS NOT NULL
), bn AS (
  SELECT a.key_value AS lookup_key,
         CASE WHEN s.n IS NULL THEN 'missing' WHEN s.n = 1 THEN 'found' ELSE 'ambiguous' END AS status,
         CASE WHEN s.n = 1 THEN s.u END AS profile_uuid, CASE WHEN s.n = 1 THEN s.nm END AS profile_name
  FROM (SELECT key_value, lower(regexp_replace(replace(key_value, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fk
        FROM ak WHERE key_kind = 'name') a
  LEFT JOIN (SELECT fn, count(*) AS n, min(uuid) AS u, min(name) AS nm FROM pr GROUP BY fn) s
    ON a.fk = s.fn
), dg AS (
  SELECT m.id, m.uuid, m.name FROM m
  WHERE m.fn IS NOT NULL AND m.fn NOT IN (SELECT fn FROM p WHERE fn IS NOT NULL)
), ns AS (
  SELECT nc.id, nc.uuid, nc.name FROM nc JOIN (SELECT name, min(id) AS id FROM nc GROUP BY name) w ON nc.id = w.id
), jn AS (
  SELECT ns.id, ns.name, ns.uuid AS expected,
         CASE WHEN bn.status = 'found' THEN bn.profile_uuid END AS actual,
         coalesce(bn.status = 'found', false) AS found,
         ns.name IN (SELECT name FROM dg WHERE name IS NOT NULL) AS dangling
  FROM ns LEFT JOIN bn ON ns.name = bn.lookup_key
  WHERE bn.status IS NULL OR bn.status <> 'ambiguous'
), rn AS (
  SELECT *, CASE WHEN dangling THEN (CASE WHEN found THEN 'unexpected' END)
                 WHEN NOT found THEN 'missing'
                 WHEN actual IS DISTINCT FROM expected THEN 'mismatch' END AS reason
  FROM jn
), bu AS (
  SELECT a.key_value AS lookup_key,
         CASE WHEN s.n IS NULL THEN 'missing' WHEN s.n = 1 THEN 'found' ELSE 'ambiguous' END AS status,
         CASE WHEN s.n = 1 THEN s.u END AS profile_uuid, CASE WHEN s.n = 1 THEN s.nm END AS profile_name
  FROM (SELECT key_value FROM ak WHERE key_kind = 'uuid') a
  LEFT JOIN (SELECT uuid, count(*) AS n, min(uuid) AS u, min(name) AS nm FROM profiles GROUP BY uuid) s
    ON a.key_value = s.uuid
), us AS (
  SELECT uc.id, uc.uuid, uc.name FROM uc JOIN (SELECT uuid, min(id) AS id FROM uc GROUP BY uuid) w ON uc.id = w.id
), ju AS (
  SELECT us.id, us.uuid, us.name AS expected,
         CASE WHEN bu.status = 'found' THEN bu.profile_name END AS actual,
         coalesce(bu.status = 'found', false) AS found,
         us.name IN (SELECT name FROM dg WHERE name IS NOT NULL) AS dangling
  FROM us LEFT JOIN bu ON us.uuid = bu.lookup_key
), ru AS (
  SELECT *, CASE WHEN dangling THEN (CASE WHEN found THEN 'unexpected' END)
                 WHEN NOT found THEN 'missing'
                 WHEN lower(regexp_replace(replace(actual, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
                      IS DISTINCT FROM lower(regexp_replace(replace(expected, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
                   THEN 'mismatch' END AS reason
  FROM ju
), pl AS (
  SELECT id FROM (SELECT id FROM nc UNION SELECT id FROM uc)
  WHERE id NOT IN (SELECT id FROM us) AND id NOT IN (SELECT id FROM ns)
), dp AS (
  SELECT m.id, m.uuid, m.name, g.count
  FROM m JOIN (SELECT fu, fn, count(*) AS count FROM m
               WHERE fu IS NOT NULL AND fn IS NOT NULL GROUP BY fu, fn HAVING count(*) > 1) g
    ON m.fu = g.fu AND m.fn = g.fn
), cm AS (
  SELECT DISTINCT p.name AS name1, m.name AS name2 FROM p JOIN m ON p.fn = m.fn
  WHERE p.name IS NOT NULL AND m.name IS NOT NULL AND p.name <> m.name
)
SELECT 'duplicate_rows' AS metric, (SELECT count(*) FROM dp) AS value
UNION ALL SELECT 'name_collision_rows', (SELECT count(*) FROM nc)
UNION ALL SELECT 'uuid_collision_rows', (SELECT count(*) FROM uc)
UNION ALL SELECT 'dangling_rows', (SELECT count(*) FROM dg)
UNION ALL SELECT 'case_mismatch_pairs', (SELECT count(*) FROM cm)
UNION ALL SELECT 'planned_deletions', (SELECT count(*) FROM pl)
UNION ALL SELECT 'affected_uuids', (SELECT count(*) FROM ak WHERE key_kind = 'uuid')
UNION ALL SELECT 'affected_names', (SELECT count(*) FROM ak WHERE key_kind = 'name')
