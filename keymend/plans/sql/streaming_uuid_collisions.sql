WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
), uc AS (
  SELECT m.id, m.uuid, m.name, g.count, g.unique_count
  FROM m JOIN (SELECT fu, count(*) AS count, count(DISTINCT fn) AS unique_count
               FROM m WHERE fu IS NOT NULL GROUP BY fu HAVING count(*) > 1) g ON m.fu = g.fu
)
SELECT id, uuid, name, count, unique_count FROM uc
