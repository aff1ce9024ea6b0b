WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
), pr AS (
  SELECT uuid, name, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM profiles
), j AS (
  SELECT m.id, m.uuid, m.name, m.fn, bu.n AS un, bu.nm AS uname, bn.n AS nn, bn.u AS nuuid
  FROM m
  LEFT JOIN (SELECT uuid, count(*) AS n, min(fn) AS nm FROM pr GROUP BY uuid) bu ON m.uuid = bu.uuid
  LEFT JOIN (SELECT fn, count(*) AS n, min(uuid) AS u FROM pr GROUP BY fn) bn ON m.fn = bn.fn
), s AS (
  SELECT *, CASE WHEN uuid IS NULL THEN 'none' WHEN un IS NOT NULL THEN 'found' ELSE 'missing' END AS uuid_status,
            CASE WHEN name IS NULL THEN 'none' WHEN nn IS NULL THEN 'missing' WHEN nn = 1 THEN 'found' ELSE 'ambiguous' END AS name_status
  FROM j
)
SELECT id, uuid_status, name_status,
       coalesce(uuid_status = 'found' AND name_status = 'found' AND nuuid = uuid AND uname = fn, false) AS agrees
FROM s
