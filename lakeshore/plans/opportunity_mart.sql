-- Current opportunities of active current people with decoded status.
WITH o AS (SELECT * FROM opportunities QUALIFY row_number() OVER (PARTITION BY opportunityid ORDER BY modifiedon DESC) = 1),
c AS (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY modifiedon DESC) = 1),
l AS (SELECT DISTINCT attributevalue, value FROM option_labels WHERE objecttypecode = 'opportunity' AND attributename = 'statuscode' AND langid = 1033)
SELECT o.opportunityid AS OpportunityId, o.contactid AS PersonId, o.ie_programid AS ProgramId, o.ie_offeringname AS OfferingName,
       l.value AS OpportunityStatus, o.ie_startdate AS StartingDate, o.ie_enddate AS EndingDate,
       o.ie_onlineapplicationdate AS OnlineApplicationDate, o.ie_onlineapplicationprogress AS OnlineApplicationProgress,
       o.ie_initialcontactcategory AS OppInitialContactCategory, o.ie_initialcontact AS OppInitialContact,
       c.ie_initialcontactcategory AS InitialContactCategory, c.ie_initialcontact AS InitialContact,
       o.createdon AS CreationDate, o.modifiedon AS LastUpdate
FROM o JOIN c ON o.contactid = c.contactid AND c.statecode = 0
LEFT JOIN l ON o.statuscode = l.attributevalue
