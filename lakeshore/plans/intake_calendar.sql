-- Intake month, default season and academic year of each distinct intake name.
WITH n AS (SELECT DISTINCT ie_offeringname FROM opportunities WHERE ie_offeringname IS NOT NULL),
m(abbr, num) AS (VALUES ('JAN',1),('FEB',2),('MAR',3),('APR',4),('MAY',5),('JUN',6),('JUL',7),('AUG',8),('SEP',9),('OCT',10),('NOV',11),('DEC',12),
                        ('ENE',1),('ABR',4),('AGO',8),('DIC',12)),
s(num, season) AS (VALUES (1,'Winter'),(2,'Winter'),(3,'Spring'),(4,'Spring'),(5,'Spring'),(6,'Summer'),(7,'Summer'),(8,'Summer'),(9,'Autumn'),(10,'Autumn'),(11,'Autumn'),(12,'Winter')),
p AS (
  SELECT ie_offeringname, upper(regexp_replace(ie_offeringname, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS t FROM n
), d AS (
  SELECT p.ie_offeringname,
         CASE WHEN regexp_full_match(t, '[A-Z]{3}-[0-9]{4}') AND m.num IS NOT NULL
              THEN make_date(CAST(substr(t, 5, 4) AS INTEGER), m.num, 1) END AS intake_date
  FROM p LEFT JOIN m ON substr(p.t, 1, 3) = m.abbr
)
SELECT d.ie_offeringname, d.intake_date, s.season,
       CASE WHEN d.intake_date IS NULL THEN NULL
            WHEN month(d.intake_date) >= 9 THEN CAST(year(d.intake_date) AS VARCHAR) || '/' || CAST(year(d.intake_date) + 1 AS VARCHAR)
            ELSE CAST(year(d.intake_date) - 1 AS VARCHAR) || '/' || CAST(year(d.intake_date) AS VARCHAR) END AS academic_year
FROM d LEFT JOIN s ON month(d.intake_date) = s.num
