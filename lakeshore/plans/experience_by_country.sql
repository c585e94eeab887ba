-- Active professional experience per normalised country.
WITH e AS (SELECT DISTINCT * FROM experiences WHERE statecode = 0 AND ie_experiencetype = 'Professional'),
p AS (
  SELECT contactid, nullif(lower(regexp_replace(ie_countryname, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')), '') AS country,
         ie_startdate AS s, coalesce(ie_enddate, DATE '2027-01-01') AS t FROM e
)
SELECT country, count(DISTINCT contactid) AS people, count(*) AS periods, CAST(sum(t - s) AS BIGINT) AS days
FROM p WHERE s IS NOT NULL AND t >= s AND country IS NOT NULL GROUP BY country
