WITH a AS (
  SELECT DISTINCT * FROM api_responses
), c AS (
  SELECT *,
         CASE WHEN endpoint = 'profile_by_uuid' AND status_code = 204 THEN true
              WHEN status_code <> 200 OR status_code IS NULL OR NOT json_valid(body) THEN false
              WHEN endpoint = 'profile_by_uuid' THEN trim(body) LIKE '{%}' AND json_type(body) = 'OBJECT'
                   AND coalesce(json_type(body, '$.id') = 'VARCHAR' AND json_type(body, '$.name') = 'VARCHAR', false)
              WHEN endpoint = 'profiles_by_name' THEN trim(body) LIKE '[%]' AND json_type(body) = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                       lambda x: json_type(x) = 'OBJECT' AND json_type(x, '$.id') = 'VARCHAR'
                            AND json_type(x, '$.name') = 'VARCHAR')), true)
              ELSE false END AS usable
  FROM a
), k AS (
  SELECT endpoint, request_key, count(DISTINCT request_id) AS attempts,
         arg_max_null(status_code, (fetched_at, request_id)) AS last_status,
         bool_or(coalesce(usable, false)) AS any_usable
  FROM c GROUP BY endpoint, request_key
)
SELECT endpoint, request_key, attempts, CAST(last_status AS INTEGER) AS last_status FROM k WHERE NOT any_usable
