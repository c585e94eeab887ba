-- Whether a current contact has any active experience record, and the filled-in ones as text.
WITH c AS (SELECT DISTINCT contactid FROM contacts),
e AS (SELECT DISTINCT * FROM experiences WHERE statecode = 0),
a AS (
  SELECT contactid, count(*) AS n,
         list(regexp_replace(ie_organization, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') || ' (' || coalesce(regexp_replace(ie_position, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g'), '') || ', '
              || coalesce(regexp_replace(ie_countryname, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g'), '') || ')')
           FILTER (WHERE regexp_replace(ie_organization, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') <> '') AS pieces
  FROM e GROUP BY contactid
)
SELECT c.contactid, a.n IS NOT NULL AS has_experience,
       CASE WHEN len(a.pieces) > 0 THEN array_to_string(list_sort(a.pieces), '; ') END AS details
FROM c LEFT JOIN a USING (contactid)
