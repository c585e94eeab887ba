-- Active aids of active people with three priority fellowship slots and the granted amount.
WITH c AS (
  SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY modifiedon DESC) = 1
), aid AS (
  SELECT ie_financialaidid, first(ie_enrollmentid ORDER BY modifiedon DESC NULLS LAST, ie_applicationfafellowshipid) FILTER (WHERE ie_enrollmentid IS NOT NULL) AS enr,
    first(contactid ORDER BY modifiedon DESC NULLS LAST, ie_applicationfafellowshipid) FILTER (WHERE contactid IS NOT NULL) AS cid,
    first(ie_aidstatus ORDER BY modifiedon DESC NULLS LAST, ie_applicationfafellowshipid) FILTER (WHERE ie_aidstatus IS NOT NULL) AS st,
    first(ie_aidstatecode ORDER BY modifiedon DESC NULLS LAST, ie_applicationfafellowshipid) FILTER (WHERE ie_aidstatecode IS NOT NULL) AS sc
  FROM fellowships GROUP BY 1
), f AS (SELECT DISTINCT * FROM fellowships WHERE statecode = 0),
s AS (SELECT ie_financialaidid, sum(ie_amount) AS amt FROM f WHERE lower(regexp_replace(ie_status, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) = 'approved' GROUP BY 1),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ie_financialaidid
      ORDER BY coalesce(lower(regexp_replace(ie_status, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) = 'approved', false) DESC, modifiedon DESC NULLS LAST, ie_applicationfafellowshipid) AS k
  FROM f
), slots AS (
  SELECT ie_financialaidid,
    max(ie_name) FILTER (WHERE k = 1) AS Fellowship1, max(ie_discounttype) FILTER (WHERE k = 1) AS Fellowship1Type,
    max(ie_status) FILTER (WHERE k = 1) AS Fellowship1Status, max(ie_amount) FILTER (WHERE k = 1) AS Fellowship1Amount,
    max(ie_name) FILTER (WHERE k = 2) AS Fellowship2, max(ie_discounttype) FILTER (WHERE k = 2) AS Fellowship2Type,
    max(ie_status) FILTER (WHERE k = 2) AS Fellowship2Status, max(ie_amount) FILTER (WHERE k = 2) AS Fellowship2Amount,
    max(ie_name) FILTER (WHERE k = 3) AS Fellowship3, max(ie_discounttype) FILTER (WHERE k = 3) AS Fellowship3Type,
    max(ie_status) FILTER (WHERE k = 3) AS Fellowship3Status, max(ie_amount) FILTER (WHERE k = 3) AS Fellowship3Amount
  FROM r GROUP BY 1
)
SELECT aid.ie_financialaidid AS FinancialAidId, aid.enr AS EnrollmentId, aid.cid AS PersonId, aid.st AS FinancialAidStatus,
       CAST(CASE WHEN lower(regexp_replace(aid.st, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) = 'granted' THEN coalesce(s.amt, 0) ELSE 0 END AS DECIMAL(28,2)) AS AmountGranted,
       slots.* EXCLUDE (ie_financialaidid)
FROM aid JOIN c ON aid.cid = c.contactid AND c.statecode = 0
LEFT JOIN s USING (ie_financialaidid) LEFT JOIN slots USING (ie_financialaidid)
WHERE aid.sc = 0
