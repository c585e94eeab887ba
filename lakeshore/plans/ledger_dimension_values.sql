-- Names of the department, cost centre and purpose of each distinct posting.
WITH m AS (
  SELECT upper(regexp_replace(DATAAREAID, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS co,
         DIMENSIONCODE AS code, NUM AS num, min(DESCRIPTION) AS name
  FROM ledger_dimensions GROUP BY ALL
), p AS (
  SELECT DISTINCT RECID, DATAAREAID, DIMENSION,
         upper(regexp_replace(DATAAREAID, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS co
  FROM ledger_trans
)
SELECT RECID, DATAAREAID, a.name AS department, b.name AS cost_centre, c.name AS purpose
FROM p
LEFT JOIN m a ON a.co = p.co AND a.code = 0 AND a.num = nullif(DIMENSION[1], '')
LEFT JOIN m b ON b.co = p.co AND b.code = 1 AND b.num = nullif(DIMENSION[2], '')
LEFT JOIN m c ON c.co = p.co AND c.code = 2 AND c.num = nullif(DIMENSION[3], '')
