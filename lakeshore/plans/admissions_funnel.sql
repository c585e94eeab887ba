-- Funnel counts per program and academic year of the current opportunities.
WITH o AS (SELECT * FROM opportunities QUALIFY row_number() OVER (PARTITION BY opportunityid ORDER BY modifiedon DESC) = 1),
m(abbr, num) AS (VALUES ('JAN',1),('FEB',2),('MAR',3),('APR',4),('MAY',5),('JUN',6),('JUL',7),('AUG',8),('SEP',9),('OCT',10),('NOV',11),('DEC',12),
                        ('ENE',1),('ABR',4),('AGO',8),('DIC',12)),
p AS (SELECT o.*, upper(regexp_replace(ie_offeringname, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS t FROM o WHERE ie_programid IS NOT NULL),
d AS (
  SELECT p.*, CASE WHEN regexp_full_match(t, '[A-Z]{3}-[0-9]{4}') AND m.num IS NOT NULL
                   THEN make_date(CAST(substr(t, 5, 4) AS INTEGER), m.num, 1) END AS idate
  FROM p LEFT JOIN m ON substr(p.t, 1, 3) = m.abbr
)
SELECT ie_programid,
       CASE WHEN idate IS NULL THEN NULL
            WHEN month(idate) >= 9 THEN CAST(year(idate) AS VARCHAR) || '/' || CAST(year(idate) + 1 AS VARCHAR)
            ELSE CAST(year(idate) - 1 AS VARCHAR) || '/' || CAST(year(idate) AS VARCHAR) END AS academic_year,
       count(*) AS opportunities, count(*) FILTER (WHERE statecode = 0) AS open,
       count(*) FILTER (WHERE statecode = 1) AS won, count(*) FILTER (WHERE statecode = 2) AS lost,
       count(ie_onlineapplicationdate) AS applications, count(DISTINCT contactid) AS people
FROM d GROUP BY ALL
