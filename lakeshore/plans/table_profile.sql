-- Column profile of contacts.
SELECT 1 AS position, 'contactid' AS column_name, 'string' AS data_type, count(contactid) AS non_null, count(*) AS rows FROM contacts
UNION ALL SELECT 2 AS position, 'firstname' AS column_name, 'string' AS data_type, count(firstname) AS non_null, count(*) AS rows FROM contacts
UNION ALL SELECT 3 AS position, 'lastname' AS column_name, 'string' AS data_type, count(lastname) AS non_null, count(*) AS rows FROM contacts
UNION ALL SELECT 4 AS position, 'emailaddress1' AS column_name, 'string' AS data_type, count(emailaddress1) AS non_null, count(*) AS rows FROM contacts
UNION ALL SELECT 5 AS position, 'telephone1' AS column_name, 'string' AS data_type, count(telephone1) AS non_null, count(*) AS rows FROM contacts
UNION ALL SELECT 6 AS position, 'gendercode' AS column_name, 'int' AS data_type, count(gendercode) AS non_null, count(*) AS rows FROM contacts
UNION ALL SELECT 7 AS position, 'ie_contacttype' AS column_name, 'int' AS data_type, count(ie_contacttype) AS non_null, count(*) AS rows FROM contacts
UNION ALL SELECT 8 AS position, 'ie_initialcontactcategory' AS column_name, 'string' AS data_type, count(ie_initialcontactcategory) AS non_null, count(*) AS rows FROM contacts
UNION ALL SELECT 9 AS position, 'ie_initialcontact' AS column_name, 'string' AS data_type, count(ie_initialcontact) AS non_null, count(*) AS rows FROM contacts
UNION ALL SELECT 10 AS position, 'ie_homecountry' AS column_name, 'string' AS data_type, count(ie_homecountry) AS non_null, count(*) AS rows FROM contacts
UNION ALL SELECT 11 AS position, 'ie_communicationlanguage' AS column_name, 'string' AS data_type, count(ie_communicationlanguage) AS non_null, count(*) AS rows FROM contacts
UNION ALL SELECT 12 AS position, 'statecode' AS column_name, 'int' AS data_type, count(statecode) AS non_null, count(*) AS rows FROM contacts
UNION ALL SELECT 13 AS position, 'createdon' AS column_name, 'timestamp' AS data_type, count(createdon) AS non_null, count(*) AS rows FROM contacts
UNION ALL SELECT 14 AS position, 'modifiedon' AS column_name, 'timestamp' AS data_type, count(modifiedon) AS non_null, count(*) AS rows FROM contacts
