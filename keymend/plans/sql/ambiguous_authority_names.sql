WITH pr AS (
  SELECT uuid, name, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM profiles
)
SELECT fn AS name_folded, count(*) AS profiles FROM pr WHERE fn IS NOT NULL GROUP BY fn HAVING count(*) >= 2
