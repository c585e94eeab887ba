-- Programs sorted by long name (nulls last) then id, with their position.
SELECT row_number() OVER (ORDER BY ie_longname ASC NULLS LAST, ie_programid) AS pos, ie_programid, ie_longname FROM programs
