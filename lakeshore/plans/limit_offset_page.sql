-- Rows 11 to 30 of programs in id order.
SELECT * FROM (SELECT row_number() OVER (ORDER BY ie_programid) AS pos, ie_programid, ie_name FROM programs) WHERE pos > 10 AND pos <= 30
