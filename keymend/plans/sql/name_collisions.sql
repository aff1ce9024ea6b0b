WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
), nc AS (
  SELECT m.id, m.name, m.uuid, g.count, g.unique_count
  FROM m JOIN (SELECT fn, count(*) AS count, count(DISTINCT fu) AS unique_count
               FROM m WHERE fn IS NOT NULL GROUP BY fn HAVING count(*) > 1) g ON m.fn = g.fn
)
SELECT id, name, uuid, count, unique_count FROM nc
