-- Programs taking the raw names of an existing core program, one hop.
SELECT p.ie_programid,
       CASE WHEN c.ie_programid IS NOT NULL THEN c.ie_name ELSE p.ie_name END AS ie_name,
       CASE WHEN c.ie_programid IS NOT NULL THEN c.ie_longname ELSE p.ie_longname END AS ie_longname,
       CASE WHEN c.ie_programid IS NOT NULL THEN c.ie_shortname ELSE p.ie_shortname END AS ie_shortname,
       c.ie_programid IS NOT NULL AS core_applied
FROM programs p LEFT JOIN programs c ON p.ie_coreid = c.ie_programid
