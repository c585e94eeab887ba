-- Contacts as read back from lake CSV: key first, empty text as null.
SELECT * REPLACE (nullif(contactid, '') AS contactid, nullif(firstname, '') AS firstname, nullif(lastname, '') AS lastname, nullif(emailaddress1, '') AS emailaddress1, nullif(telephone1, '') AS telephone1, nullif(ie_initialcontactcategory, '') AS ie_initialcontactcategory, nullif(ie_initialcontact, '') AS ie_initialcontact, nullif(ie_homecountry, '') AS ie_homecountry, nullif(ie_communicationlanguage, '') AS ie_communicationlanguage) FROM contacts
