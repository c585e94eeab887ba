-- Distinct normalised countries of active experiences minus one, at least zero.
WITH v AS (
  SELECT contactid, count(DISTINCT nullif(lower(regexp_replace(ie_countryname, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')), '')) AS n
  FROM experiences WHERE statecode = 0 GROUP BY contactid
)
SELECT k.contactid, CAST(greatest(coalesce(v.n, 0) - 1, 0) AS INTEGER) AS visited
FROM (SELECT DISTINCT contactid FROM experiences) k LEFT JOIN v USING (contactid)
