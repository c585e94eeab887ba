-- Approved fellowship amounts of granted aids, summed per aid.
WITH aid AS (SELECT ie_financialaidid, first(ie_aidstatus ORDER BY modifiedon DESC NULLS LAST, ie_applicationfafellowshipid) FILTER (WHERE ie_aidstatus IS NOT NULL) AS st FROM fellowships GROUP BY 1),
f AS (SELECT DISTINCT * FROM fellowships WHERE statecode = 0),
s AS (SELECT ie_financialaidid, sum(ie_amount) AS amt FROM f WHERE lower(regexp_replace(ie_status, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) = 'approved' GROUP BY 1)
SELECT aid.ie_financialaidid,
       CAST(CASE WHEN lower(regexp_replace(aid.st, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) = 'granted' THEN coalesce(s.amt, 0) ELSE 0 END AS DECIMAL(28,2)) AS amount_granted
FROM aid LEFT JOIN s USING (ie_financialaidid)
