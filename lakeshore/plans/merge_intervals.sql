-- Maximal disjoint segments of each contact's active professional periods (gaps-and-islands on days).
WITH e AS (SELECT DISTINCT * FROM experiences WHERE statecode = 0 AND ie_experiencetype = 'Professional'),
p AS (
  SELECT contactid, ie_startdate AS s, coalesce(ie_enddate, DATE '2027-01-01') AS t FROM e
  WHERE ie_startdate IS NOT NULL AND coalesce(ie_enddate, DATE '2027-01-01') > ie_startdate
), days AS (
  SELECT DISTINCT contactid, s + CAST(i AS INTEGER) AS day FROM p, range(0, CAST(t - s AS BIGINT)) r(i)
), g AS (
  SELECT contactid, day, day - CAST(row_number() OVER (PARTITION BY contactid ORDER BY day) AS INTEGER) AS grp FROM days
)
SELECT contactid, min(day) AS seg_start, max(day) + 1 AS seg_end FROM g GROUP BY contactid, grp
