-- Distinct offerings of real programs with intake date and academic year.
WITH m(abbr, num) AS (VALUES ('JAN',1),('FEB',2),('MAR',3),('APR',4),('MAY',5),('JUN',6),('JUL',7),('AUG',8),('SEP',9),('OCT',10),('NOV',11),('DEC',12),
                        ('ENE',1),('ABR',4),('AGO',8),('DIC',12)),
o AS (
  SELECT DISTINCT ie_programid AS ProgramId, upper(regexp_replace(ie_offeringname, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS Intake FROM opportunities
  WHERE ie_programid IS NOT NULL AND ie_offeringname IS NOT NULL
), r AS (
  SELECT * FROM o WHERE Intake <> '' AND ProgramId NOT IN (SELECT ie_programid FROM programs WHERE ie_untrueprogram = 1)
), d AS (
  SELECT r.*, CASE WHEN regexp_full_match(Intake, '[A-Z]{3}-[0-9]{4}') AND m.num IS NOT NULL
                   THEN make_date(CAST(substr(Intake, 5, 4) AS INTEGER), m.num, 1) END AS IntakeDate
  FROM r LEFT JOIN m ON substr(r.Intake, 1, 3) = m.abbr
)
SELECT ProgramId, Intake, IntakeDate,
       CASE WHEN IntakeDate IS NULL THEN NULL
            WHEN month(IntakeDate) >= 9 THEN CAST(year(IntakeDate) AS VARCHAR) || '/' || CAST(year(IntakeDate) + 1 AS VARCHAR)
            ELSE CAST(year(IntakeDate) - 1 AS VARCHAR) || '/' || CAST(year(IntakeDate) AS VARCHAR) END AS AcademicYear
FROM d
