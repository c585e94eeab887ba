-- Start date of each current opportunity shifted by the default offset of its program type.
WITH o AS (SELECT * FROM opportunities QUALIFY row_number() OVER (PARTITION BY opportunityid ORDER BY modifiedon DESC) = 1),
off(code, days) AS (VALUES (1, -90), (2, -60), (3, -30), (4, -15), (5, -30), (6, -120))
SELECT o.opportunityid, o.ie_startdate, CAST(o.ie_startdate + off.days AS DATE) AS deadline
FROM o LEFT JOIN programs p ON o.ie_programid = p.ie_programid LEFT JOIN off ON p.ie_programtype = off.code
