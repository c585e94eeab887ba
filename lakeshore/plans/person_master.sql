-- One record per person: contacts linked by e-mails or phone numbers, with the best known details.
WITH RECURSIVE c AS (
  SELECT *, nullif(lower(regexp_replace(emailaddress1, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')), '') AS e, regexp_replace(telephone1, '[^0-9]', '', 'g') AS p
  FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY modifiedon DESC) = 1
), links AS (
  SELECT a.contactid AS x, b.contactid AS y FROM c a JOIN c b ON a.e = b.e
  UNION SELECT a.contactid, b.contactid FROM c a JOIN c b ON a.p = b.p AND length(a.p) >= 7
), reach(x, y) AS (
  SELECT contactid, contactid FROM c
  UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x
), person AS (SELECT x AS contactid, min(y) AS person_id FROM reach GROUP BY x
), o AS (
  SELECT contactid, count(*) AS n FROM (
    SELECT contactid FROM opportunities QUALIFY row_number() OVER (PARTITION BY opportunityid ORDER BY modifiedon DESC) = 1
  ) GROUP BY contactid
)
SELECT person_id, count(*) AS contacts, bool_or(statecode = 0) AS active,
       first(firstname ORDER BY modifiedon DESC, contactid) FILTER (regexp_replace(firstname, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(lastname, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') <> '') AS firstname,
       first(lastname ORDER BY modifiedon DESC, contactid) FILTER (regexp_replace(firstname, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(lastname, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') <> '') AS lastname,
       first(emailaddress1 ORDER BY modifiedon DESC, contactid) FILTER (regexp_replace(emailaddress1, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') <> '') AS emailaddress1,
       first(telephone1 ORDER BY modifiedon DESC, contactid) FILTER (regexp_replace(telephone1, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') <> '') AS telephone1,
       first(ie_homecountry ORDER BY modifiedon DESC, contactid) FILTER (regexp_replace(ie_homecountry, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g') <> '') AS ie_homecountry,
       coalesce(sum(n), 0)::BIGINT AS opportunities
FROM c JOIN person USING (contactid) LEFT JOIN o USING (contactid) GROUP BY person_id
