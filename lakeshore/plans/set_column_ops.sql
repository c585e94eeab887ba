-- Country sets of each current contact, with and without the home country.
WITH c AS (
  SELECT contactid, nullif(lower(regexp_replace(ie_homecountry, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')), '') AS home FROM contacts
  QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY modifiedon DESC) = 1
), s AS (
  SELECT contactid, list_sort(list_distinct(list(nullif(lower(regexp_replace(ie_countryname, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')), '')))) AS found
  FROM experiences WHERE statecode = 0 GROUP BY contactid
), j AS (SELECT c.contactid, c.home, coalesce(s.found, []::VARCHAR[]) AS countries FROM c LEFT JOIN s USING (contactid))
SELECT contactid, countries,
       CASE WHEN home IS NULL THEN countries ELSE list_sort(list_distinct(list_append(countries, home))) END AS with_home,
       CASE WHEN home IS NULL THEN NULL ELSE list_contains(countries, home) END AS home_in_set
FROM j
