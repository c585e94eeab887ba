-- Real active programs per school and how many are in the commercial catalogue.
WITH r AS (SELECT * FROM programs WHERE statecode = 0 AND (ie_untrueprogram IS NULL OR ie_untrueprogram <> 1)),
l AS (SELECT DISTINCT ie_programid, ie_ieschoolid FROM program_schools),
k AS (SELECT l.ie_ieschoolid, r.ie_programid, r.ie_comercialcatalog = 1 AS cat FROM l JOIN r USING (ie_programid))
SELECT s.ie_ieschoolid, s.ie_name, count(DISTINCT k.ie_programid) AS programs,
       count(DISTINCT k.ie_programid) FILTER (WHERE k.cat) AS in_catalog
FROM schools s LEFT JOIN k USING (ie_ieschoolid) GROUP BY s.ie_ieschoolid, s.ie_name
