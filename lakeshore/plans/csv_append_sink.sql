-- Opportunities as read back from the appended extract: empty text as null.
SELECT * REPLACE (nullif(opportunityid, '') AS opportunityid, nullif(contactid, '') AS contactid, nullif(ie_programid, '') AS ie_programid, nullif(ie_offeringname, '') AS ie_offeringname, nullif(ie_initialcontactcategory, '') AS ie_initialcontactcategory, nullif(ie_initialcontact, '') AS ie_initialcontact) FROM opportunities
