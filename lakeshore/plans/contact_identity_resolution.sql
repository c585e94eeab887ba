-- Clusters of current contacts linked by shared e-mails or phone numbers (transitive closure).
WITH RECURSIVE c AS (
  SELECT contactid, nullif(lower(regexp_replace(emailaddress1, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')), '') AS e,
         regexp_replace(telephone1, '[^0-9]', '', 'g') AS p
  FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY modifiedon DESC) = 1
), links AS (
  SELECT a.contactid AS x, b.contactid AS y FROM c a JOIN c b ON a.e = b.e
  UNION SELECT a.contactid, b.contactid FROM c a JOIN c b ON a.p = b.p AND length(a.p) >= 7
), reach(x, y) AS (
  SELECT contactid, contactid FROM c
  UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x
)
SELECT x AS contactid, min(y) AS cluster_id, count(DISTINCT y) AS cluster_size FROM reach GROUP BY x
