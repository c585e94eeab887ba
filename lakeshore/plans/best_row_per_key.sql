-- Latest-starting active experience per contact and kind (ties: lowest id).
SELECT contactid, ie_experiencetype, ie_experienceid, ie_startdate, ie_enddate, ie_countryname
FROM (SELECT DISTINCT * FROM experiences WHERE statecode = 0)
QUALIFY row_number() OVER (PARTITION BY contactid, ie_experiencetype ORDER BY ie_startdate DESC NULLS LAST, ie_experienceid) = 1
