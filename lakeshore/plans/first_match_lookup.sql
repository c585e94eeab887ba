-- Current opportunities with the first recorded version of their contact.
WITH o AS (SELECT * FROM opportunities QUALIFY row_number() OVER (PARTITION BY opportunityid ORDER BY modifiedon DESC) = 1),
c AS (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY modifiedon) = 1)
SELECT opportunityid, o.contactid, firstname, lastname, c.ie_initialcontactcategory, c.ie_initialcontact
FROM o LEFT JOIN c ON o.contactid = c.contactid
