-- Records and linked records of each extract of the online-application system.
WITH c AS (
  SELECT *, nullif(lower(regexp_replace(emailaddress1, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')), '') AS e
  FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY modifiedon DESC) = 1
), o AS (
  SELECT * FROM (SELECT * FROM opportunities QUALIFY row_number() OVER (PARTITION BY opportunityid ORDER BY modifiedon DESC) = 1)
  WHERE ie_onlineapplicationdate IS NOT NULL
), r AS (
  SELECT 'Person' AS extract, contactid AS id, contactid FROM c
  UNION SELECT CASE ie_experiencetype WHEN 'Academic' THEN 'AcademicTraining' ELSE 'ProfessionalExperience' END, ie_experienceid, contactid
  FROM experiences WHERE ie_experiencetype IN ('Academic', 'Professional')
  UNION SELECT 'AdmissionTest', ie_applicationfafellowshipid, contactid FROM fellowships
  UNION SELECT 'AppliedInstitution', ie_ieschoolid, contactid FROM o JOIN program_schools USING (ie_programid)
  WHERE ie_ieschoolid IS NOT NULL AND contactid IS NOT NULL
  UNION SELECT 'LanguageCompetence', contactid, contactid FROM c WHERE regexp_matches(ie_communicationlanguage, '[^\s\p{Z}]')
  UNION SELECT 'NationalityRecord', contactid, contactid FROM c WHERE regexp_matches(ie_homecountry, '[^\s\p{Z}]')
)
SELECT extract, count(*) AS records, count(c.e) AS linked FROM r LEFT JOIN c USING (contactid) GROUP BY extract
UNION ALL SELECT 'OnlineApplication', count(*), count(c.contactid) FROM o LEFT JOIN c USING (contactid)
