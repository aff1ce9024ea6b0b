WITH a AS (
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
), saved AS (
  SELECT endpoint, request_key, status, profile_uuid, profile_name FROM r WHERE rn = 1
), p AS (
  SELECT uuid, name, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn FROM profiles
), now AS (
  SELECT s.*, lower(regexp_replace(replace(s.profile_name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS saved_fold, p.uuid AS u, p.name AS n, p.fn,
         count(p.uuid) OVER (PARTITION BY s.endpoint, s.request_key) AS matches
  FROM saved s LEFT JOIN p
    ON CASE WHEN s.endpoint = 'profile_by_uuid' THEN p.uuid = s.request_key ELSE p.fn = lower(regexp_replace(replace(s.request_key, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) END
), one AS (
  SELECT DISTINCT endpoint, request_key, status, profile_uuid, profile_name, saved_fold,
         CASE matches WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS current_status,
         CASE WHEN matches = 1 THEN u END AS current_uuid,
         CASE WHEN matches = 1 THEN n END AS current_name,
         CASE WHEN matches = 1 THEN fn END AS current_fold
  FROM now
)
SELECT endpoint, request_key, status AS saved_status, profile_uuid AS saved_uuid, profile_name AS saved_name,
       current_status, current_uuid, current_name
FROM one
WHERE status <> current_status
   OR (status = 'found' AND (profile_uuid <> current_uuid OR saved_fold <> current_fold))
