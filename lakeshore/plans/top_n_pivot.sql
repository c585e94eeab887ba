-- Names and amounts of the three largest active fellowships per aid.
WITH aid AS (SELECT DISTINCT ie_financialaidid FROM fellowships),
r AS (
  SELECT ie_financialaidid, ie_name, ie_amount,
         row_number() OVER (PARTITION BY ie_financialaidid ORDER BY ie_amount DESC NULLS LAST, ie_applicationfafellowshipid) AS k
  FROM (SELECT DISTINCT * FROM fellowships WHERE statecode = 0)
)
SELECT aid.ie_financialaidid,
       max(ie_name) FILTER (WHERE k = 1) AS name_1, max(ie_amount) FILTER (WHERE k = 1) AS amount_1,
       max(ie_name) FILTER (WHERE k = 2) AS name_2, max(ie_amount) FILTER (WHERE k = 2) AS amount_2,
       max(ie_name) FILTER (WHERE k = 3) AS name_3, max(ie_amount) FILTER (WHERE k = 3) AS amount_3
FROM aid LEFT JOIN r USING (ie_financialaidid) GROUP BY aid.ie_financialaidid
