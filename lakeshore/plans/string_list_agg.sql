-- Sorted, comma-joined active fellowship names per aid.
WITH aid AS (SELECT DISTINCT ie_financialaidid FROM fellowships),
f AS (SELECT DISTINCT * FROM fellowships WHERE statecode = 0),
n AS (SELECT ie_financialaidid, list(nullif(regexp_replace(ie_name, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g'), '')) FILTER (WHERE nullif(regexp_replace(ie_name, '^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g'), '') IS NOT NULL) AS names FROM f GROUP BY 1)
SELECT aid.ie_financialaidid, CASE WHEN len(n.names) > 0 THEN array_to_string(list_sort(n.names), ', ') END AS names
FROM aid LEFT JOIN n USING (ie_financialaidid)
