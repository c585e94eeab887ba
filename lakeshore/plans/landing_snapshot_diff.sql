-- Contacts that differ between the landings at the start of 2020 and of 2023.
WITH a AS (
  SELECT * FROM (SELECT * FROM contacts WHERE modifiedon < '2020-01-01' QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY modifiedon DESC) = 1)
  WHERE statecode = 0
), b AS (
  SELECT * FROM (SELECT * FROM contacts WHERE modifiedon < '2023-01-01' QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY modifiedon DESC) = 1)
  WHERE statecode = 0
), d AS (
  SELECT coalesce(a.contactid, b.contactid) AS contactid,
         CASE WHEN a.contactid IS NULL THEN 'added' WHEN b.contactid IS NULL THEN 'removed' ELSE 'changed' END AS change,
         list_filter([
           CASE WHEN a.createdon IS DISTINCT FROM b.createdon THEN 'createdon' END,
           CASE WHEN a.emailaddress1 IS DISTINCT FROM b.emailaddress1 THEN 'emailaddress1' END,
           CASE WHEN a.firstname IS DISTINCT FROM b.firstname THEN 'firstname' END,
           CASE WHEN a.gendercode IS DISTINCT FROM b.gendercode THEN 'gendercode' END,
           CASE WHEN a.ie_communicationlanguage IS DISTINCT FROM b.ie_communicationlanguage THEN 'ie_communicationlanguage' END,
           CASE WHEN a.ie_contacttype IS DISTINCT FROM b.ie_contacttype THEN 'ie_contacttype' END,
           CASE WHEN a.ie_homecountry IS DISTINCT FROM b.ie_homecountry THEN 'ie_homecountry' END,
           CASE WHEN a.ie_initialcontact IS DISTINCT FROM b.ie_initialcontact THEN 'ie_initialcontact' END,
           CASE WHEN a.ie_initialcontactcategory IS DISTINCT FROM b.ie_initialcontactcategory THEN 'ie_initialcontactcategory' END,
           CASE WHEN a.lastname IS DISTINCT FROM b.lastname THEN 'lastname' END,
           CASE WHEN a.modifiedon IS DISTINCT FROM b.modifiedon THEN 'modifiedon' END,
           CASE WHEN a.telephone1 IS DISTINCT FROM b.telephone1 THEN 'telephone1' END
         ], lambda x: x IS NOT NULL) AS differing
  FROM a FULL JOIN b ON a.contactid = b.contactid
)
SELECT contactid, change, CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM d WHERE change <> 'changed' OR len(differing) > 0
