-- Entry channels of opportunities against those of their active people.
WITH o AS (SELECT * FROM opportunities QUALIFY row_number() OVER (PARTITION BY opportunityid ORDER BY modifiedon DESC) = 1),
c AS (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY modifiedon DESC) = 1),
j AS (
  SELECT nullif(lower(regexp_replace(o.ie_initialcontactcategory, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')), '') AS a,
         nullif(lower(regexp_replace(c.ie_initialcontactcategory, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')), '') AS b,
         coalesce(o.statecode = 1, false) AS won
  FROM o JOIN c ON o.contactid = c.contactid AND c.statecode = 0
), k AS (SELECT a AS channel FROM j UNION SELECT b FROM j)
SELECT channel, count(*) FILTER (a IS NOT DISTINCT FROM channel) AS on_opportunity, count(*) FILTER (b IS NOT DISTINCT FROM channel) AS on_person,
       count(*) FILTER (a IS NOT DISTINCT FROM channel AND b IS NOT DISTINCT FROM channel) AS on_both,
       count(*) FILTER (won AND a IS NOT DISTINCT FROM channel) AS won_on_opportunity,
       count(*) FILTER (won AND b IS NOT DISTINCT FROM channel) AS won_on_person
FROM k JOIN j ON a IS NOT DISTINCT FROM channel OR b IS NOT DISTINCT FROM channel GROUP BY channel
