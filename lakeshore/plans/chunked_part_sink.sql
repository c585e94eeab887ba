-- Experiences as read back from the chunked CSV files: empty text as null.
SELECT * REPLACE (nullif(ie_experienceid, '') AS ie_experienceid, nullif(contactid, '') AS contactid, nullif(ie_experiencetype, '') AS ie_experiencetype, nullif(ie_countryname, '') AS ie_countryname, nullif(ie_organization, '') AS ie_organization, nullif(ie_position, '') AS ie_position) FROM experiences
