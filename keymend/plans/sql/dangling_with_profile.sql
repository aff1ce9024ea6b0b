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
)
SELECT dg.id, dg.name, bn.profile_uuid FROM dg JOIN bn ON dg.name = bn.lookup_key WHERE bn.status = 'found'
