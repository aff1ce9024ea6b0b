WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
), g AS (
  SELECT 'name' AS key_kind, fn AS key_value, count(*) AS rows FROM m WHERE fn IS NOT NULL GROUP BY fn
  UNION ALL
  SELECT 'uuid', fu, count(*) FROM m WHERE fu IS NOT NULL GROUP BY fu
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY key_kind ORDER BY rows DESC, key_value ASC) AS INTEGER) AS rank FROM g
)
SELECT key_kind, key_value, rows, rank FROM r WHERE rank <= 10
