WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
), dp AS (
  SELECT m.id, m.uuid, m.name, g.count
  FROM m JOIN (SELECT fu, fn, count(*) AS count FROM m
               WHERE fu IS NOT NULL AND fn IS NOT NULL GROUP BY fu, fn HAVING count(*) > 1) g
    ON m.fu = g.fu AND m.fn = g.fn
)
SELECT id, uuid, name, count FROM dp
