WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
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
), a AS (
  SELECT DISTINCT * FROM api_responses
), c AS (
  SELECT *,
         CASE WHEN endpoint = 'profile_by_uuid' AND status_code = 200 AND trim(body) LIKE '{%}'
                   AND json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.id') = 'VARCHAR' AND json_type(body, '$.name') = 'VARCHAR'
              THEN 'obj'
              WHEN endpoint = 'profiles_by_name' AND status_code = 200 AND trim(body) LIKE '[%]'
                   AND json_valid(body) AND json_type(body) = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(
                         CAST(json_extract(body, '$[*]') AS JSON[]),
                         lambda x: json_type(x) = 'OBJECT' AND json_type(x, '$.id') = 'VARCHAR'
                              AND json_type(x, '$.name') = 'VARCHAR')), true)
              THEN 'arr'
              WHEN endpoint = 'profile_by_uuid' AND status_code = 204 THEN 'none'
         END AS kind
  FROM a
), u AS (
  SELECT endpoint, request_key, fetched_at, request_id,
         CASE WHEN kind = 'none' THEN 'missing'
              WHEN kind = 'obj' THEN 'found'
              WHEN json_array_length(body) = 0 THEN 'missing'
              WHEN json_array_length(body) = 1 THEN 'found'
              ELSE 'ambiguous' END AS status,
         CASE WHEN kind = 'obj' THEN body ->> '$.id'
              WHEN kind = 'arr' AND json_array_length(body) = 1 THEN body ->> '$[0].id' END AS profile_uuid,
         CASE WHEN kind = 'obj' THEN body ->> '$.name'
              WHEN kind = 'arr' AND json_array_length(body) = 1 THEN body ->> '$[0].name' END AS profile_name
  FROM c WHERE kind IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint, request_key ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM u
), lg AS (
  SELECT request_key AS lookup_key, status, profile_uuid, profile_name FROM r WHERE rn = 1 AND endpoint = 'profiles_by_name'
)
SELECT lg.* FROM lg WHERE lg.lookup_key IN (SELECT key_value FROM ak WHERE key_kind = 'name')
UNION ALL
SELECT bn.* FROM bn WHERE bn.lookup_key NOT IN (SELECT lookup_key FROM lg)
