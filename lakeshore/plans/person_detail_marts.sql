-- Active experience records of active current people.
WITH c AS (
  SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY modifiedon DESC) = 1
)
SELECT DISTINCT e.ie_experienceid AS RecordId, e.contactid AS PersonId, e.ie_experiencetype AS Kind,
       e.ie_startdate AS StartDate, e.ie_enddate AS EndDate, e.ie_countryname AS Country,
       e.ie_organization AS Organization, e.ie_position AS Position
FROM experiences e JOIN c ON e.contactid = c.contactid AND c.statecode = 0
WHERE e.statecode = 0
