-- Each current contact's active experience records as a sorted list; null when none.
WITH c AS (SELECT DISTINCT contactid FROM contacts),
e AS (SELECT DISTINCT * FROM experiences WHERE statecode = 0),
l AS (
  SELECT contactid, list({'id': ie_experienceid, 'kind': ie_experiencetype, 'start': ie_startdate, 'end': ie_enddate, 'country': ie_countryname}
                         ORDER BY ie_startdate ASC NULLS LAST, ie_experienceid) AS records
  FROM e GROUP BY contactid
)
SELECT c.contactid, l.records FROM c LEFT JOIN l USING (contactid)
