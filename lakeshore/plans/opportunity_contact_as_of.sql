-- Current opportunities with the last version of their contact known when they were created.
WITH o AS (
  SELECT opportunityid, contactid, createdon FROM opportunities
  QUALIFY row_number() OVER (PARTITION BY opportunityid ORDER BY modifiedon DESC) = 1
), v AS (SELECT DISTINCT contactid, modifiedon, emailaddress1, ie_contacttype, ie_homecountry, statecode FROM contacts)
SELECT o.opportunityid, o.contactid, o.createdon, v.modifiedon AS known_since, v.emailaddress1, v.ie_contacttype, v.ie_homecountry,
       v.statecode AS contact_statecode
FROM o ASOF LEFT JOIN v ON o.contactid = v.contactid AND o.createdon >= v.modifiedon
