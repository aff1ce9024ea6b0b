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
)
SELECT endpoint, request_key, status, profile_uuid, profile_name, fetched_at FROM r WHERE rn = 1
