-- Years covered by the union of each contact's active professional periods (set of days).
WITH e AS (SELECT DISTINCT * FROM experiences WHERE statecode = 0 AND ie_experiencetype = 'Professional'),
p AS (
  SELECT contactid, ie_startdate AS s, coalesce(ie_enddate, DATE '2027-01-01') AS t FROM e
  WHERE ie_startdate IS NOT NULL AND coalesce(ie_enddate, DATE '2027-01-01') > ie_startdate
), d AS (
  SELECT contactid, count(DISTINCT s + CAST(i AS INTEGER)) AS days FROM p, range(0, CAST(t - s AS BIGINT)) r(i) GROUP BY contactid
)
SELECT k.contactid, coalesce(d.days, 0) / 365.25 AS years
FROM (SELECT DISTINCT contactid FROM experiences) k LEFT JOIN d USING (contactid)
