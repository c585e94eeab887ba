WITH months(name, number) AS (
  VALUES ('JAN', 1), ('FEB', 2), ('MAR', 3), ('APR', 4), ('MAY', 5), ('JUN', 6), ('JUL', 7), ('AUG', 8), ('SEP', 9),
         ('OCT', 10), ('NOV', 11), ('DEC', 12), ('ENE', 1), ('ABR', 4), ('AGO', 8), ('DIC', 12)
), named AS (
  SELECT *, upper(regexp_replace(ie_offeringname, '^\s+|\s+$', '', 'g')) AS intake FROM opportunities
  QUALIFY row_number() OVER (PARTITION BY opportunityid ORDER BY modifiedon DESC) = 1
), counted AS (
  SELECT ie_programtype AS program_type, make_date(CAST(right(intake, 4) AS INT), number, 1) AS intake_date, createdon,
         ie_onlineapplicationdate AS applied, won_on
  FROM named
  JOIN months ON regexp_full_match(intake, '[A-Z]{3}-[0-9]{4}') AND name = left(intake, 3)
  LEFT JOIN (SELECT DISTINCT ie_programid, ie_programtype FROM programs) USING (ie_programid)
  LEFT JOIN (SELECT opportunityid, min(modifiedon) AS won_on FROM opportunities WHERE statecode = 1 GROUP BY 1) USING (opportunityid)
), days AS (
  SELECT *, CAST(weeks AS INT) AS weeks_before, intake_date - CAST(7 * weeks AS INT) + 1 AS after FROM counted, range(53) w(weeks)
), pace AS (
  SELECT program_type, intake_date, weeks_before,
         count(*) FILTER (createdon < after) AS opportunities,
         count(*) FILTER (createdon < after AND applied < after) AS applications,
         count(*) FILTER (createdon < after AND won_on < after) AS won
  FROM days GROUP BY ALL
)
SELECT p.*, l.opportunities AS last_year_opportunities, l.applications AS last_year_applications, l.won AS last_year_won
FROM pace p
LEFT JOIN pace l ON l.program_type IS NOT DISTINCT FROM p.program_type AND l.weeks_before = p.weeks_before
  AND l.intake_date = CAST(p.intake_date - INTERVAL 1 YEAR AS DATE)
