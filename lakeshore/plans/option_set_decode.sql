-- English gender and contact-type labels of every contacts row.
WITH g AS (SELECT DISTINCT attributevalue, value FROM option_labels WHERE objecttypecode = 'contact' AND attributename = 'gendercode' AND langid = 1033),
t AS (SELECT DISTINCT attributevalue, value FROM option_labels WHERE objecttypecode = 'contact' AND attributename = 'ie_contacttype' AND langid = 1033)
SELECT c.contactid, c.modifiedon, g.value AS gender, t.value AS contact_type
FROM contacts c LEFT JOIN g ON c.gendercode = g.attributevalue LEFT JOIN t ON c.ie_contacttype = t.attributevalue
