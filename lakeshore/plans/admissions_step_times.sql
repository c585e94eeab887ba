-- Median days from interest to application and to the first closing version, per program.
WITH o AS (SELECT * FROM opportunities QUALIFY row_number() OVER (PARTITION BY opportunityid ORDER BY modifiedon DESC) = 1),
x AS (SELECT opportunityid, min(modifiedon) AS closed_on FROM opportunities WHERE statecode IN (1, 2) GROUP BY opportunityid)
SELECT ie_programid, count(*) AS opportunities, count(ie_onlineapplicationdate) AS applied,
       median(ie_onlineapplicationdate::DATE - createdon::DATE)::DOUBLE AS median_days_to_apply, count(closed_on) AS closed,
       median(closed_on::DATE - createdon::DATE)::DOUBLE AS median_days_to_close
FROM o LEFT JOIN x USING (opportunityid) WHERE ie_programid IS NOT NULL GROUP BY ie_programid
