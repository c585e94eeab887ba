-- Active current people with experience years (overlaps once) and visited countries.
WITH c AS (
  SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY modifiedon DESC) = 1
), e AS (SELECT DISTINCT * FROM experiences WHERE statecode = 0),
p AS (
  SELECT contactid, ie_startdate AS s, coalesce(ie_enddate, DATE '2027-01-01') AS t FROM e
  WHERE ie_experiencetype = 'Professional' AND ie_startdate IS NOT NULL AND coalesce(ie_enddate, DATE '2027-01-01') > ie_startdate
), d AS (
  SELECT contactid, count(DISTINCT s + CAST(i AS INTEGER)) AS days
  FROM p, range(0, CAST(t - s AS BIGINT)) r(i) GROUP BY contactid
), v AS (
  SELECT contactid, count(DISTINCT nullif(lower(regexp_replace(ie_countryname, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')), '')) AS n
  FROM e WHERE ie_experiencetype IN ('Professional', 'Academic') GROUP BY contactid
)
SELECT c.contactid AS PersonId, c.firstname || ' ' || c.lastname AS FullName, c.emailaddress1 AS EmailAddress,
       c.telephone1 AS Telephone, c.ie_homecountry AS HomeCountry, c.ie_initialcontactcategory AS InitialContactCategory,
       coalesce(d.days, 0) / 365.25 AS TotalYearsExperience,
       CAST(greatest(coalesce(v.n, 0) - 1, 0) AS INTEGER) AS VisitedCountries,
       c.createdon AS CreationDate, c.modifiedon AS LastUpdate
FROM c LEFT JOIN d USING (contactid) LEFT JOIN v USING (contactid)
WHERE c.statecode = 0
