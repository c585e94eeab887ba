-- Programs with each distinct linked school name; null when none is known.
WITH n AS (SELECT DISTINCT ps.ie_programid, s.ie_name AS school_name FROM program_schools ps JOIN schools s USING (ie_ieschoolid))
SELECT p.ie_programid, n.school_name FROM programs p LEFT JOIN n USING (ie_programid)
